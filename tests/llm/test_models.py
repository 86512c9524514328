"""Toxicity, decontamination, mixing and language-model scores on small made-up rows."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import context_mixing, decontamination, lm_scoring, mixing, toxicity

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def test_toxicity_learns_pairs_of_terms(spark):
    rng, rows, labels = random.Random(1), [], []
    for i in range(1500):  # made up: "grumpf" is an insult only beside the group "martians"
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = prose(rng, 12).split() + ["grumpf!"] * insult + ["Martians"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(insult and group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    model = toxicity.fit(docs, spark.createDataFrame(labels[:1000] + [(3, None), (None, 1)], "doc_id long, toxic int"))
    odd = spark.createDataFrame([(9000, None, "x"), (9001, "", "x"), (None, "grumpf martians " * 50_000, "x")], docs.schema)
    got = {r.doc_id: r for r in toxicity.score(docs.union(odd), model).collect()}
    right = sum(got[i].predicted == toxic for i, toxic in labels[1000:])
    assert right >= 0.97 * 500
    assert got[9000].score == got[9001].score < 0.7 and got[None].predicted == 1
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    kept = toxicity.drop_toxic(docs.union(odd), model)
    assert kept.columns == docs.columns and kept.count() == sum(not r.predicted for r in got.values())
    untrained = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score(docs, untrained).collect()} == {0.5}


def test_benchmark_passages_are_found_also_paraphrased(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randint(12, 60)), "x") for i in range(40)] + [(99, None, "x"), (None, "no id", "x"), (98, " ", "x"), (1, None, "x")]
    rows, want = [], {}
    for i in range(300):
        text = prose(rng, rng.randint(0, 300)).split()
        if i % 3 == 0:
            passage = items[i % 40][1].split()
            if i % 2:  # a paraphrase: every tenth word changed
                passage = [w if k % 10 != 4 else "other" for k, w in enumerate(passage)]
            at = rng.randint(0, len(text))
            text[at:at] = passage
            want[i] = items[i % 40][0]
        rows.append((i, " ".join(text), "x"))
    rows += [(1000, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    found = decontamination.fit(docs, spark.createDataFrame(items, "item_id long, text string, lang string"))
    got = {r.doc_id: r for r in decontamination.contaminated(docs, found).collect()}
    assert len(got) == len(rows)
    assert {i: r.item_ids for i, r in got.items() if r.contaminated} == {i: [k] for i, k in want.items()}
    assert decontamination.drop_contaminated(docs, found).count() == len(rows) - len(want)
    nothing = decontamination.fit(docs, spark.createDataFrame([], "item_id long, text string"))
    assert decontamination.contaminated(docs, nothing).where("contaminated").count() == 0
    assert decontamination.contaminated(docs.limit(0), found).count() == 0


def test_exact_copies_are_found_in_a_large_benchmark(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randint(12, 40))) for i in range(3000)]
    rows = [(i, f"{prose(rng, rng.randint(0, 60))} {items[i * 15][1]} {prose(rng, 60)}") for i in range(200)]
    docs = spark.createDataFrame(rows + [(1000 + i, prose(rng, 150)) for i in range(100)], "doc_id long, text string")
    found = decontamination.fit(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: r.item_ids for r in decontamination.contaminated(docs, found).where("contaminated").collect()}
    assert got == {i: [i * 15] for i in range(200)}


def test_long_passages_are_found(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, (49, 150, 3000)[i % 3])) for i in range(400)]
    rows = [(i, f"{prose(rng, rng.randint(0, 60))} {items[i * 10][1]} {prose(rng, 60)}") for i in range(40)]
    docs = spark.createDataFrame(rows + [(1000 + i, prose(rng, 700)) for i in range(40)], "doc_id long, text string")
    found = decontamination.fit(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: r.item_ids for r in decontamination.contaminated(docs, found).where("contaminated").collect()}
    assert got == {i: [i * 10] for i in range(40)}


def test_pieces_cover_a_passage():
    for n in range(1, 200):
        found = decontamination.pieces([b"%d" % i for i in range(n)])
        assert {w for p in found for w in p} == {b"%d" % i for i in range(n)}
        assert max(map(len, found)) <= 48 and min(map(len, found)) >= min(n, 16)


def test_common_subsequence():
    rng = random.Random(3)
    for _ in range(200):
        a, b = (rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 80)) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
        assert decontamination.common_subsequence(a, b) == row[-1]


def test_raking_meets_all_marginals():
    rng = np.random.default_rng(4)
    tokens = rng.integers(1, 1000, 60).astype(float)
    groups = [np.arange(60) % 5, np.arange(60) // 5 % 4, np.arange(60) // 20]
    targets = [mixing.tempered(np.bincount(g, tokens)) for g in groups]
    weights = mixing.rake(tokens, groups, targets)
    for g, t in zip(groups, targets):
        assert np.allclose(np.bincount(g, weights), t, atol=1e-5)


def test_mixture_follows_its_targets(spark):
    docs = spark.range(40_000).selectExpr(
        "id doc_id", "repeat('word ', 20) text", "if(id % 3 = 0, 'hot', concat('s', id % 7)) source",
        "element_at(array('en', 'de', null), int(id % 11 % 3) + 1) lang", "'x' topic")
    cells = mixing.probabilities(docs, mixing.kind_of_text(F.col("text"))).toPandas()
    assert math.isclose(cells.target.sum(), 1, abs_tol=1e-6) and cells.probability.max() == 1
    drawn = mixing.mix(docs, mixing.kind_of_text(F.col("text")))
    assert drawn.columns == docs.columns
    got = {r.source: r["count"] for r in drawn.groupBy("source").count().collect()}
    for source, target in cells.groupby("source").target.sum().items():
        assert abs(got[source] / sum(got.values()) - target) < 0.02
    assert mixing.mix(docs.limit(0), mixing.kind_of_text(F.col("text"))).count() == 0


def test_odd_documents_do_not_shrink_the_mixture(spark):
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "repeat('word ', 20) text", "if(id % 3 = 0, 'hot', concat('s', id % 7)) source", "'en' lang")
    odd = spark.createDataFrame([(-1, "", "s1", "en"), (-2, None, "s2", "en"), (-3, "one", "rare", "xx")],
                                "doc_id long, text string, source string, lang string")
    topic = mixing.kind_of_text(F.col("text"))
    kept, more = mixing.mix(docs, topic).count(), mixing.mix(docs.union(odd), topic)
    assert kept > 10_000 and abs(more.count() - kept) < 0.02 * kept
    assert more.where("doc_id < 0").count() == 3


def test_keep_rates():
    tokens, weights = np.array([1000, 1000, 1, 0.0]), np.array([0.3, 0.699, 0.001, 0])
    rates = mixing.keep_rates(tokens, weights)
    lacking = np.maximum(0, weights - tokens * rates / (tokens[0] * rates[0] / weights[0])).sum()
    assert rates[1] == rates[2] == rates[3] == 1 and math.isclose(lacking, 0.01)
    assert (mixing.keep_rates(tokens, tokens / tokens.sum()) == 1).all()
    assert (mixing.keep_rates(np.zeros(2), np.zeros(2)) == 1).all() and len(mixing.keep_rates(np.zeros(0), np.zeros(0))) == 0


def test_code_and_probabilities():
    rng = random.Random(5)
    code = context_mixing.Code.of(np.arange(256))
    paths = {tuple((n[b], v[b]) for r, n, v in zip(code.reach, code.nodes, code.bits) if r[b]) for b in range(256)}
    assert len(paths) == 256 and math.isclose(sum(2.0 ** -len(p) for p in paths), 1)
    texts = [prose(rng, 40).encode().split() for _ in range(200)]
    counts = np.zeros((len(context_mixing.ORDERS), 2 * context_mixing.SLOTS), np.int32)
    data = context_mixing.joined(texts)[0]
    context_mixing.count(data, code, counts)
    model = context_mixing.Model.learn(code, counts, [data])
    together, alone = model.log10_words(texts), np.concatenate([model.log10_words([t]) for t in texts])
    assert np.allclose(together, alone, rtol=1e-4)
    assert together.sum() > -math.log10(256) * len(data)  # far fewer than 8 bits a byte


def test_model_learns_from_every_text(spark):
    rng = random.Random(11)
    texts = [prose(rng, 12) for _ in range(1500)] + ["ΩΨ " * 40 + str(i) for i in range(500)]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").repartition(3)
    model = lm_scoring.train(rows, lm_scoring.word_counts(rows)[1])
    data = context_mixing.joined([context_mixing.normal(t) for t in [*texts, None]])[0]
    code = context_mixing.Code.of(np.bincount(data, minlength=256))
    counts = np.zeros((len(context_mixing.ORDERS), 2 * context_mixing.SLOTS), np.int32)
    context_mixing.count(data, code, counts)
    want = context_mixing.Model.learn(code, counts, [data])
    assert model.code == code and (model.tables == want.tables).all() and np.allclose(model.weights, want.weights, atol=1e-4)


def test_blended_words():
    words, starts = [b"a", b"b", b"a", b"a", b"c"], np.array([0, 3])
    own = lm_scoring.repeated(words, starts)
    assert own.tolist() == [0, 0, 0.5, 0, 0]
    spelled, counted = np.array([-3.0, -2, -40, -1, -5]), np.array([0.1, 0, 0, 0.5, 0.2])
    logs, more = lm_scoring.blend(spelled, own, counted, starts)
    chances = np.stack([10 ** spelled, own, counted]).T
    for i, start in enumerate([0, 0, 0, 3, 3]):
        shares = lm_scoring.BEGIN + sum((c / c.sum() for c in chances[start:i]), np.zeros(3))
        shares /= shares.sum()
        assert math.isclose(10 ** logs[i], shares @ chances[i], rel_tol=1e-6)
        late = logs[i] + math.log10(1 + 10 ** more[i] * 0.25)  # a count found later gives the same as one known at once
        assert math.isclose(10 ** late, shares @ (chances[i] + [0, 0, 0.25]), rel_tol=1e-6)


def test_held_out_texts_are_predicted_better_than_by_word_counts(spark):
    rng = random.Random(8)
    new = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    common = [new() for _ in range(400)]
    docs = []
    for i in range(300):
        mine = [new() for _ in range(3)]  # made-up names that one text alone repeats
        docs.append((i, " ".join(rng.choice(rng.choice([common, common, mine])) for _ in range(60))))
    scores = lm_scoring.score(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") % 5 == 0)
    score, base = scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.95 * base


@pytest.mark.parametrize("frequent", [5, 1_000_000])
def test_scores_equal_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    rng = random.Random(6)
    rows = [(i, prose(rng, rng.randint(0, 80)).title(), "x") for i in range(150)] + [(500, None, "x"), (501, "ÉÀ\x0bb \x1f", "x"), (3, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(3)
    got = lm_scoring.score(docs, toxicity.held_out(F.col("doc_id"), 7, 2)).collect()
    words = lambda t: (t or "").encode().lower().split()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    seen = Counter(w for i, t, _ in rows if not held(i) for w in [*words(t), None])
    n, kinds = sum(seen.values()), len(seen)
    want = sorted((held(i), len(words(t)) + 1, sum(seen[w] > 0 for w in [*words(t), None]), n,
                   round(sum(math.log10((seen[w] + 1) / (n + kinds + 1)) for w in [*words(t), None]), 6)) for i, t, _ in rows)
    assert sorted((r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert lm_scoring.score(docs.limit(0), F.lit(False)).count() == 0
    assert lm_scoring.score(docs, F.lit(True)).where("n_known = 0 and score < 0").count() == len(rows)


def test_wanted_weights_are_met(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "word " * 20, str(s), str(l), "x", 1) for i, (s, l) in enumerate(zip(rng.choice(list("abc"), 9000), rng.choice(["en", "de"], 9000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, cell string, probability int")
    wanted = {"source": {"a": 0.6, "b": 0.1, "absent": 0.0}, "lang": {"en": 0.7, "de": 0.3}}
    kept = mixing.mix(docs, F.lit("one"), targets=wanted).toPandas()
    assert list(kept.columns) == docs.columns and len(kept) > 3000
    for name, shares in (("source", {"a": 0.6, "b": 0.1, "c": 0.3}), ("lang", wanted["lang"])):
        found = kept[name].value_counts(normalize=True)
        assert all(abs(found[value] - share) < 0.03 for value, share in shares.items()), found


def test_any_column_names_can_be_mixed(spark):
    names = ["doc", "topic", "draw", "cell", "probability", "selected", "_cell", "tokens"]
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit(None).cast("string").alias("source"),
                                  F.lit("en").alias("lang"), *[F.lit(i).alias(name) for i, name in enumerate(names)])
    kept = mixing.mix(docs, mixing.kind_of_text(F.col("text")))
    assert kept.columns == docs.columns and kept.count() == 50 and kept.first().asDict()["selected"] == 5

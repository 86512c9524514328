"""The native edit join against plain edit distances over all pairs of small made-up lines."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import line_dedup
from tidemark.llm.line_dedup import banded_edits, differing_parts, near_lines


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng: random.Random, line: str, n: int) -> str:
    for _ in range(n):
        i = rng.randrange(len(line))
        line = rng.choice([line[:i] + line[i + 1:], line[:i] + rng.choice("abé") + line[i:],
                           line[:i] + rng.choice("abé") + line[i + 1:]])
    return line


def test_banded_distance_equals_plain_distance(spark):
    rng, pairs = random.Random(1), []
    for _ in range(300):
        a = "".join(rng.choice("abé𝄞") for _ in range(rng.randint(9, 40)))
        pairs.append((a, changed(rng, a, rng.randint(0, 4))))
    for t in (1, 2, 3):
        near = [(a, b) for a, b in pairs if abs(len(a) - len(b)) <= t]
        got = spark.createDataFrame(near, "a string, b string").select(
            "a", "b", banded_edits(F.split("a", ""), F.split("b", ""), t).alias("d"),
            differing_parts(F.col("a"), F.col("b"), t).alias("parts")).collect()
        for r in got:
            want = edits(r.a, r.b)
            assert edits(r.parts.a, r.parts.b) == want and min(len(r.parts.a), len(r.parts.b)) > t
            assert r.d == want if want <= t else r.d > t, (r, want)


def test_links_equal_all_pairs(spark):
    rng, docs = random.Random(2), []
    bases = ["".join(rng.choice("abc de") for _ in range(30)).strip() + "x" * 6 for _ in range(12)]
    for i in range(60):
        docs.append((i, "\n".join(changed(rng, rng.choice(bases), rng.randint(0, 3)) for _ in range(3)), "extra"))
    docs += [(None, "short\n\n  \nshort", "extra"), (70, None, None), (71, "", None), (72, bases[0] * 2000, "long"),
             (5, docs[5][1], "repeated row")]
    got = {r.line_id: r for r in near_lines(spark.createDataFrame(docs, "doc_id int, text string, line string"), 2, 24).collect()}
    lines = sorted({x for _, t, _ in docs for x in (t or "").split("\n") if x.strip(" ")})
    ids = {r.line: r.id for r in spark.createDataFrame([(x,) for x in lines], "line string")
           .select("line", F.xxhash64("line").alias("id")).collect()}
    assert set(got) == set(ids.values())
    rank = lambda x: (got[ids[x]].doc_id is None, got[ids[x]].doc_id or 0, ids[x])
    for a in lines:
        near = [b for b in lines if a != b and min(len(a), len(b)) >= 24 and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2]
        row = got[ids[a]]
        assert row.n_links == len(near), a[:80]
        assert row.near_copy == any(rank(b) < rank(a) for b in near)
    assert got[ids["short"]].copies == 2 and got[ids["short"]].doc_id is None


@pytest.mark.parametrize("t", [2, 3])
def test_short_lines_are_linked_too(spark, t):
    rng = random.Random(3)
    bases = ["".join(rng.choice("abcdefgh ") for _ in range(n)) for n in range(2, 24) for _ in range(2)]
    lines = sorted({x for b in bases for x in [b, *(changed(rng, b, rng.randint(1, 3)) for _ in range(5))] if x.strip(" ")})
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in near_lines(docs, t).collect()}
    allowed = lambda n: max(0, min(t, math.isqrt(n) - 1))
    assert got == {i: sum(a != b and edits(a, b) <= allowed(min(len(a), len(b))) for b in lines) for i, a in enumerate(lines)}


def test_lines_of_one_template_are_linked_without_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD", 20)
    rng, lines = random.Random(4), set()
    base = "".join(rng.choice("abcdefgh ") for _ in range(40))
    while len(lines) < 190:
        i = rng.randrange(40)
        line = base[:i] + "".join(rng.choice("ijklmnop") for _ in range(6)) + base[i:]
        lines |= {line, changed(rng, line, rng.randint(1, 2))} if rng.random() < 0.2 else {line}
    lines = sorted(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    links = [sum(a != b and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2 for b in lines) for a in lines]
    assert {r.doc_id: r.n_links for r in near_lines(docs).collect()} == dict(enumerate(links))
    table = docs.select(F.col("doc_id").alias("line_id"), F.col("text").alias("line"), F.length("text").alias("n_chars"))
    pairs = line_dedup._long_pairs(line_dedup._shared_segments(table, 2), table, 2)
    assert sum(links) / 2 <= pairs.distinct().count() < 5 * len(lines)


@pytest.mark.parametrize("letters", ["ab", "abé"])
def test_crowded_lines_of_few_letters_lose_no_link(spark, monkeypatch, letters):
    monkeypatch.setattr(line_dedup, "CROWD", 20)
    rng = random.Random(5)
    bases = ["ab" * 8, "a" * 16, "".join(rng.choice(letters) for _ in range(16))]
    lines = sorted({changed(rng, rng.choice(bases), rng.randint(0, 4)) for _ in range(250)})
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in near_lines(docs).collect()}
    assert got == {i: sum(a != b and edits(a, b) <= 2 for b in lines) for i, a in enumerate(lines)}


def test_no_table_of_keys_or_characters_is_sent_to_every_worker(spark, capsys):
    lines = spark.createDataFrame([(1, "a line of some length", 21), (2, "a line of same length", 21)], "line_id long, line string, n_chars int")
    keyed = line_dedup._segments(lines, 2)
    for joined in (line_dedup._turns(lines), line_dedup._sharing(keyed, 2), line_dedup._short_pairs(lines, 0, 2)):
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_table(spark):
    assert near_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0

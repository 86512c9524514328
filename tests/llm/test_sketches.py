"""Sketches against exact shingle sets of small made-up texts."""

import hashlib
import random

from pyspark.sql import functions as F

from tidemark.llm import sketches


def shingles(text: str) -> set:
    w = text.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_edits_and_likeness(spark):
    rng = random.Random(3)
    texts = {i * 7: " ".join(rng.choice("ab cd ef gh ij kl mn".split()) for _ in range(rng.randint(0, 60))) for i in range(40)}
    texts |= {500: "", 501: None, 502: "é 𝄞\tx\n", 10**12: "far away id"}
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, last string")
    for group in (3, 1024):
        out, order = sketches.with_next_text(docs, group)
        following = {r.doc_id: r.n for r in out.withColumn("n", F.lead("text").over(order)).where("not last").collect()}
        ids = sorted(texts)
        assert following == {i: texts[j] or "" for i, j in zip(ids, ids[1:] + ids[:1])}
    got = {r.doc_id: r for r in sketches.fingerprint_edits(docs).collect()}
    assert len(got) == len(texts)
    for i, j in zip(ids, ids[1:] + ids[:1]):
        own, nxt = texts[i] or "", texts[j] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + nxt[:half]
        assert got[i].n_chars == len(own)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for value, other in ((got[i].near_edited, edited), (got[i].near_next, nxt)):
            a, b = shingles(own), shingles(other)
            assert abs(value - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9
        assert got[i].n_shingles == len(shingles(own))


def test_estimates_and_merging(spark):
    a, b = " ".join(map(str, range(6000))), " ".join(map(str, range(3000, 9000)))
    row = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, c string").select(
        sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b"), sketches.sketch(F.col("c")).alias("c")).select(
        sketches.resemblance(F.col("a"), F.col("b")).alias("r"), sketches.containment(F.col("a"), F.col("b")).alias("c"),
        sketches.distinct_shingles(F.col("a")).alias("n"),
        F.size(F.array_except(sketches.merge(F.col("a"), F.col("b")), F.col("c"))).alias("lost")).first()
    assert abs(row.r - 1 / 3) < 0.15 and abs(row.c - 0.5) < 0.2 and abs(row.n / 6000 - 1) < 0.3 and row.lost <= 1


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert sketches.fingerprint_edits(spark.createDataFrame([], schema)).count() == 0
    rows = sketches.fingerprint_edits(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], schema)).collect()
    assert len(rows) == 3 and len({r.fingerprint for r in rows}) == 1
    alone = sketches.fingerprint_edits(spark.createDataFrame([(1, "a b c")], schema)).collect()
    assert len(alone) == 1 and alone[0].near_next == 1

"""Exact clustering against a plain version on small made-up vectors."""

import hashlib
import math
import random

from tidemark.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k, rounds, seed):
    vectors = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    order = sorted(vectors, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    means = [v for _, v in order[:k]]
    for turn in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means)) for _, v in vectors]
        if turn == rounds:
            break
        for c in range(len(means)):
            own = [v for (_, v), (_, at) in zip(vectors, found) if at == c]
            if own:
                means[c] = [sum(x) // len(own) for x in zip(*own)]
    inertia = {c: sum(d for d, at in found if at == c) for c in range(len(means))}
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in means]
    return [(i, c, d, inertia[c], sum(inertia.values()), digest[c]) for (i, _), (d, c) in zip(vectors, found)]


def test_same_clusters_as_the_plain_version(spark):
    rng = random.Random(5)
    # eighths have an exact floor, and few values give ties and repeated vectors
    rows = [(i, [rng.randint(-9, 9) / 8 for _ in range(5)]) for i in range(400)]
    rows += [(7, rows[7][1]), (None, [0.0] * 5), (900, [1000.0, -1000.0, 0.5, 0.001, -0.001])]
    odd = [(901, None), (902, [1.0]), (903, [1.0] * 4 + [None]), (904, [float("nan")] * 5), (905, [float("inf")] * 5), (906, [1e30] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(3)
    for k, rounds in ((9, 4), (1, 2), (1000, 1)):
        got = centroids.cluster_vectors(table, 5, k, rounds, seed=3).collect()
        assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, plain(rows, k, rounds, 3)))


def test_chunks_are_lossless(spark, monkeypatch):
    rows = [(i, [i % 3, -i, 7]) for i in range(50)]
    chunk = centroids.encode(spark.createDataFrame(rows, "vec_id long, components array<int>").coalesce(1), 3).collect()[0]
    pairs, last = chunk.subvectors
    assert len(pairs) == 100 and last == [7]
    assert [(i, [*pairs[2 * a:2 * a + 2], last[b]]) for i, a, b in zip(chunk.vec_id, *chunk.codes)] == rows


def test_no_vectors(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA), 5, 3, 2).count() == 0

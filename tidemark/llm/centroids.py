"""Exact k-means over integer vectors, with distances summed from subvector dictionaries.

Vectors are stored once in chunks. In each chunk, every block of neighbouring
dimensions is replaced, without loss, by codes into a dictionary of the block's
distinct subvectors. A round then works out the distance of each distinct
subvector to the centroids once, and a vector's distance is the sum of the
entries that its codes point at. All arithmetic is on integers, so results do
not depend on how the rows are split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: Vectors that share dictionaries, at most, and the dimensions of a block.
CHUNK, WIDTH = 1 << 16, 2
#: Scaled components from this size on count as malformed, so that squared distances stay below 2 ** 63.
LARGEST = 1 << 27


def integer_vectors(rows: DataFrame, dims: int, scale: int) -> DataFrame:
    """``(vec_id, components)`` of the well-formed vectors, each component as ``floor(scale * x)``.

    A vector is well-formed if it has ``dims`` components, none of them null, not
    finite, or of a scaled size of 2 ** 27 or more.
    """
    x = F.col("embedding").cast("array<double>")
    fits = (F.size(x) == dims) & F.forall(x, lambda v: F.coalesce(F.abs(v * scale) < LARGEST, F.lit(False)))
    return rows.where(fits).select(F.col("vec_id").cast("long"),
                                   F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("components"))


def _lists(parts: list) -> pa.Array:
    """One row that holds the arrays ``parts``."""
    inner = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(np.concatenate(parts), pa.int32()))
    return pa.ListArray.from_arrays(pa.array([0, len(parts)], pa.int32()), inner)


def encode(vectors: DataFrame, dims: int) -> DataFrame:
    """Chunks of ``vectors(vec_id, components)``: ids, and for each block its distinct subvectors and the codes."""
    def chunk(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids = table["vec_id"].combine_chunks()
        values = table["components"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
        found = [np.unique(values[:, d:d + WIDTH], axis=0, return_inverse=True) for d in range(0, dims, WIDTH)]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             _lists([distinct.ravel() for distinct, _ in found]), _lists([code.ravel() for _, code in found])],
            ["vec_id", "subvectors", "codes"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if rows + batch.num_rows > CHUNK and held:
                yield chunk(held)
                held, rows = [], 0
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
        if held:
            yield chunk(held)

    return vectors.mapInArrow(chunks, "vec_id array<bigint>, subvectors array<array<int>>, codes array<array<int>>")


def _blocks(chunk: pa.ListScalar) -> list[np.ndarray]:
    return [np.asarray(part.values) for part in chunk]


def nearest(subvectors: list[np.ndarray], codes: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each encoded vector, the smaller number on ties, and the squared distance to it."""
    tables = []
    for flat, start in zip(subvectors, range(0, centroids.shape[1], WIDTH)):
        part = centroids[:, start:start + WIDTH]
        distinct = flat.astype(np.int64).reshape(-1, part.shape[1])
        tables.append(sum((distinct[:, d, None] - part[:, d]) ** 2 for d in range(part.shape[1])))
    cluster, distance = np.empty((2, len(codes[0])), np.int64)
    step = max(1, (1 << 21) // len(centroids))
    for i in range(0, len(cluster), step):
        total = sum(table[code[i:i + step]] for table, code in zip(tables, codes))
        cluster[i:i + step], distance[i:i + step] = total.argmin(axis=1), total.min(axis=1)
    return cluster, distance


def _cluster_sums(chunks: DataFrame, centroids: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """For each cluster with vectors, ``(sum, count)`` of every component; clusters x dimensions rows reach the driver."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subvectors, codes in zip(map(_blocks, batch["subvectors"]), map(_blocks, batch["codes"])):
                cluster, _ = nearest(subvectors, codes, centroids)
                # whole numbers below 2 ** 53, which doubles add exactly
                sums = [np.bincount(cluster, column[code], k) for flat, code in zip(subvectors, codes)
                        for column in flat.reshape(code.max() + 1, -1).T.astype(float)]
                yield pa.RecordBatch.from_pydict({
                    "cluster": np.repeat(np.arange(k), dims), "dim": np.tile(np.arange(dims), k),
                    "total": np.array(sums).T.ravel().astype(np.int64), "n": np.repeat(np.bincount(cluster, minlength=k), dims)})

    rows = (chunks.mapInArrow(add, "cluster long, dim long, total long, n long").where("n > 0").groupBy("cluster", "dim")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
    found: dict[int, list] = {}
    for row in sorted(rows):
        found.setdefault(row["cluster"], []).append((int(row["total"]), row["n"]))
    return found


def cluster_vectors(rows: DataFrame, dims: int, clusters: int, rounds: int, scale: int = 256, seed: int = 0) -> DataFrame:
    """Cluster the embeddings in ``rows(vec_id, embedding)`` by ``rounds`` exact k-means rounds.

    The first centroids are the ``clusters`` vectors with the smallest SHA-256 of
    ``seed:vec_id``, or all vectors if there are fewer. A centroid moves to the
    floored mean of its vectors and stays if it has none. Returns ``vec_id``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256``, one row for each well-formed vector (see
    :func:`integer_vectors`). Malformed vectors are left out, repeated rows count
    each, a null id is hashed as empty text, and no vectors give no rows.
    """
    vectors = integer_vectors(rows, dims, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "components").limit(clusters).collect()
    chunks = stored(encode(vectors, dims), "vector_chunks")
    centroids = np.array([row["components"] for row in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if first else 0):
        for number, totals in _cluster_sums(chunks, centroids).items():
            centroids[number] = [total // n for total, n in totals]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, subvectors, codes in zip(batch["vec_id"], map(_blocks, batch["subvectors"]), map(_blocks, batch["codes"])):
                cluster, distance = nearest(subvectors, codes, centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    assigned = stored(chunks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector_clusters")
    own = {cluster: int(total) for cluster, total in
           assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    per_cluster = rows.sparkSession.createDataFrame(
        [(i, own.get(i, 0), sum(own.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

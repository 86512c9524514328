"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def _stars(links: DataFrame) -> DataFrame:
    """One large-star step, then one small-star step; keeps every component connected."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = (both.join(low, "a").where("b > a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(low, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that a link touches.

    ``links`` has two long columns ``a`` and ``b``. ``component`` is the smallest
    node reachable. Links with a null end are ignored. Each step is written to
    shared storage, and only a count and a checksum reach the Spark driver.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen, edges = mark, stored(_stars(edges), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

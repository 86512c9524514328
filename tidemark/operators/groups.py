"""Groups of records that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_dir


def _links(df: DataFrame, a: str | Column, b: str | Column) -> DataFrame:
    return df.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()


def linked_groups(members: DataFrame, member: str, detail: str) -> DataFrame:
    """``member, group_id`` for every member: the smallest one it is linked to, or itself.

    Members are linked when they share a value of ``detail``, at any distance; a NULL
    detail links nobody. A value ties its members to the smallest of them, so a value
    that very many share gives as many links, not all pairs. Each round hangs members
    from the smallest neighbour of their neighbourhood, which shortens every chain by
    a factor, and is written to shared storage. Only a count reaches the Spark driver.
    """
    spark = members.sparkSession
    shared = members.where(F.col(detail).isNotNull()).select(member, detail).distinct()
    first = shared.groupBy(detail).agg(F.min(member).alias("first"))
    links, before = _links(shared.join(first, detail), member, "first"), None
    while True:
        path = run_dir(spark, "linked_groups")
        links.write.parquet(path)
        links = spark.read.schema("high string, low string").parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        # larger neighbours hang from the smallest of a member's neighbourhood, itself included
        both = links.union(links.select("low", "high")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = _links(both.join(lowest, "a").where("b > a"), "b", "m")
        # then smaller neighbours, and the member itself
        lowest = hung.groupBy("high").agg(F.min("low").alias("m"))
        near = hung.join(lowest, "high")
        links = _links(near, "low", "m").union(_links(near, "high", "m")).distinct()
    found = members.select(member).distinct().join(links, F.col(member) == F.col("high"), "left")
    return found.groupBy(member).agg(F.coalesce(F.min("low"), F.first(member)).alias("group_id"))

"""Set operations and generated relations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_relations(frames: Sequence[tuple[str, DataFrame]] | Sequence[DataFrame],
                    source_col: str | None = None) -> DataFrame:
    """UNION ALL aligned by column name; a column a frame lacks is NULL.

    Columns keep first-seen order. With ``source_col`` each row is tagged
    with its frame's name (frames are then ``(name, DataFrame)`` pairs) in a
    last column.
    """
    tagged = []
    for item in frames:
        name, df = item if isinstance(item, tuple) else (None, item)
        if source_col is not None:
            df = df.withColumn(source_col, F.lit(name))
        tagged.append(df)
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    if source_col is None:
        return out
    return out.select(*[c for c in out.columns if c != source_col], source_col)


def compare_relations(a: DataFrame, b: DataFrame, exclude: Sequence[str] = (),
                      summarize: bool = True) -> DataFrame:
    """Compare two versions of a relation row by row over their shared columns.

    Each distinct row (NULL equal to NULL) gets ``in_a`` and ``in_b``; with
    ``summarize`` the result counts distinct rows per ``(in_a, in_b)`` pair.
    Both sides are tagged and grouped in one shuffle, which yields the
    intersection and both differences at once.
    """
    cols = [c for c in a.columns if c in b.columns and c not in set(exclude)]
    both = (
        a.select(*cols).withColumn("__a", F.lit(True)).withColumn("__b", F.lit(False))
        .unionByName(b.select(*cols).withColumn("__a", F.lit(False)).withColumn("__b", F.lit(True)))
    )
    rows = both.groupBy(*cols).agg(F.bool_or("__a").alias("in_a"), F.bool_or("__b").alias("in_b"))
    if not summarize:
        return rows
    return rows.groupBy("in_a", "in_b").agg(F.count(F.lit(1)).alias("n_records"))


def _row_sums(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The number of rows and the sums of two hashes of each; a hash passes over NULLs, so they are marked."""
    nested = {f.name for f in df.schema if isinstance(f.dataType, (T.StructType, T.ArrayType))}
    parts = [part for c in columns for part in (F.to_json(F.struct(c)) if c in nested else F.col(c), F.col(c).isNull())]
    return [F.count("*"), *(F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)")) for seed in (1, 2))]


def changed_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: ``rows_a``, ``rows_b`` and ``changed_rows``, the rows that only one side has, repeats included.

    Both sides are summed up first, as a count and the sums of two 64-bit hashes of
    every row. Only if these differ are the rows shuffled to find those that differ.
    """
    sums_a, sums_b = (side.agg(*_row_sums(side, a.columns)).first() for side in (a, b))
    if sums_a == sums_b:
        return a.sparkSession.createDataFrame([(sums_a[0], sums_b[0], 0)], "rows_a bigint, rows_b bigint, changed_rows bigint")
    both = a.withColumn("__side", F.lit(-1)).unionByName(b.withColumn("__side", F.lit(1)))
    counted = both.groupBy(*a.columns).agg(F.count_if(F.col("__side") < 0).alias("__a"), F.count_if(F.col("__side") > 0).alias("__b"))
    sums = {"rows_a": F.col("__a"), "rows_b": F.col("__b"), "changed_rows": F.abs(F.col("__a") - F.col("__b"))}
    return counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()])


def generate_series(spark: SparkSession, start: int | dt.date, stop: int | dt.date, step: int = 1,
                    name: str = "value") -> DataFrame:
    """Numbers or dates from ``start`` up or down to ``stop``, both ends included.

    Dates step by ``step`` days. The rows are generated on the executors by
    ``spark.range``, so a long calendar never passes through the driver.
    """
    if isinstance(start, dt.date):
        return generate_series(spark, 0, (stop - start).days, step, "__day").select(
            F.date_add(F.lit(start), F.col("__day").cast("int")).alias(name))
    return spark.range(start, stop + (1 if step > 0 else -1), step).withColumnRenamed("id", name)


def date_spine(df: DataFrame, time_col: str, name: str = "date_day") -> DataFrame:
    """Every calendar day from the first to the last day of ``time_col``, no gaps.

    The bounds are found by one aggregate; the days are then exploded from a
    single sequence row per bound pair, staying in Spark.
    """
    bounds = df.agg(F.min(F.col(time_col).cast("date")).alias("lo"),
                    F.max(F.col(time_col).cast("date")).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(name))

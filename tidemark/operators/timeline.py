"""Running totals, lookups and overlaps along each key's time line.

Work is cut by key and month, and only a few rows per month are put in order across
months. So a key that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import wall_clock_micros


def running_total(df: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """``key, at, value`` with the sum of ``value`` up to and including each moment; one row per key and moment."""
    sums = df.groupBy(key, at).agg(F.sum(value).alias(value)).withColumn("__month", F.trunc(at, "month"))
    months = (sums.groupBy(F.col(key).alias("__key"), F.col("__month").alias("__of")).agg(F.sum(value).alias("__sum"))
              .withColumn("__before", F.sum("__sum").over(Window.partitionBy("__key").orderBy("__of")) - F.col("__sum")))
    within = F.sum(value).over(Window.partitionBy(key, "__month").orderBy(at))
    return (sums.withColumn("__within", within)
            .join(months, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__month") == F.col("__of")))
            .select(key, at, (F.col("__within") + F.col("__before")).alias(value)))


def as_of_join(facts: DataFrame, feed: DataFrame, key: str, at: str, changed_at: str, columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of the last row of ``feed`` with the fact's ``key`` at or before the fact's moment.

    They are NULL if there is none or the key is NULL. Facts and changes share the
    columns ``key``; those of the feed must have one row per key and moment.
    """
    state = F.struct(*columns)
    facts = facts.withColumn("__fact", F.struct("*"))
    both = (facts.select(F.col(key).alias("__key"), F.col(at).alias("__at"), "__fact").where("__key is not null")
            .unionByName(feed.select(F.col(key).alias("__key"), F.col(changed_at).alias("__at"), state.alias("__state")), allowMissingColumns=True)
            .withColumn("__month", F.trunc("__at", "month")))
    months = (both.groupBy(F.col("__key").alias("__of_key"), F.col("__month").alias("__of"))
              .agg(F.max_by("__state", F.when(F.col("__state").isNotNull(), F.col("__at"))).alias("__last"))
              .withColumn("__before", F.last("__last", ignorenulls=True).over(
                  Window.partitionBy("__of_key").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1))))
    # changes at the fact's moment come first
    order = Window.partitionBy("__key", "__month").orderBy("__at", F.col("__fact").isNotNull())
    found = (both.withColumn("__state", F.last("__state", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .where("__fact is not null").join(months, (F.col("__key") == F.col("__of_key")) & (F.col("__month") == F.col("__of")))
             .withColumn("__state", F.coalesce("__state", "__before")).select("__fact.*", *[f"__state.{c}" for c in columns]))
    return found.unionByName(facts.where(F.col(key).isNull()).drop("__fact"), allowMissingColumns=True)


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Join intervals of the same keys that overlap or touch, end to start; needs ``start <= end``."""
    order = Window.partitionBy(*keys).orderBy(start)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = df.withColumn("__opens", F.when(F.col(start) <= reached, 0).otherwise(1))
    return (opens.withColumn("__part", F.sum("__opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "__part").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("__part"))


def covered_time(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per key, microseconds that its intervals cover (``covered``) and the longest unbroken part (``longest``).

    Intervals are cut at month borders and joined within each month. Only the parts
    that reach a border, at most two a month, are then joined across months.
    """
    month = F.explode(F.sequence(F.trunc(start, "month"), F.col(end).cast("date"), F.expr("interval 1 month")))
    cut = (df.where(F.col(start) < F.col(end)).select(key, start, end, month.alias("__month"))
           .withColumn("__month", F.col("__month").cast("timestamp_ntz")))
    following = F.col("__month") + F.expr("interval 1 month")
    cut = cut.select(key, "__month", F.greatest(start, "__month").alias(start), F.least(F.col(end), following).alias(end)).where(F.col(start) < F.col(end))
    merged = merge_intervals(cut, [key, "__month"], start, end)
    border = (F.col(start) == F.col("__month")) | (F.col(end) == following)
    length = wall_clock_micros(end) - wall_clock_micros(start)
    inner = merged.where(~border).groupBy(key).agg(F.sum(length).alias("covered"), F.max(length).alias("longest"))
    outer = merge_intervals(merged.where(border).drop("__month"), [key], start, end).groupBy(key).agg(
        F.sum(length).alias("covered"), F.max(length).alias("longest"))
    return inner.unionByName(outer).groupBy(key).agg(F.sum("covered").alias("covered"), F.max("longest").alias("longest"))

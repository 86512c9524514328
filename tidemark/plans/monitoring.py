"""Freshness and anomaly monitoring.

Anomaly scoring is a three-sigma control chart: each bucket's value is
compared with the mean and sample standard deviation of up to 14 buckets
before it. Raw rows are always aggregated to buckets first; only the small
bucket series meets an unpartitioned window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import moment
from tidemark.operators.relations import date_spine

TRAINING_BUCKETS = 14
MIN_TRAINING_BUCKETS = 7
SIGMAS = 3.0


def score_series(series: DataFrame, high_only: bool = False, training: int = TRAINING_BUCKETS,
                 min_training: int = MIN_TRAINING_BUCKETS, sigmas: float = SIGMAS) -> DataFrame:
    """Score ``metric, bucket, value`` rows against the buckets before them.

    Returns ``metric, bucket, value, mean, stddev, z, is_anomaly``. ``z`` is
    rounded to 6 decimals and NULL when undefined. With fewer than
    ``min_training`` earlier buckets nothing is flagged; at zero deviation
    any change is flagged (only a rise with ``high_only``).
    """
    w = Window.partitionBy("metric").orderBy("bucket").rowsBetween(-training, -1)
    v = F.col("value").cast("double")
    scored = series.select(
        "metric", "bucket", v.alias("value"),
        F.avg(v).over(w).alias("mean"),
        F.stddev_samp(v).over(w).alias("stddev"),
        F.count(v).over(w).alias("__n"),
    )
    z = F.when(F.col("stddev") > 0, F.round((F.col("value") - F.col("mean")) / F.col("stddev"), 6))
    flat = (F.col("value") > F.col("mean")) if high_only else (F.col("value") != F.col("mean"))
    outlier = (F.col("z") > sigmas) if high_only else (F.abs(F.col("z")) > sigmas)
    anomaly = (F.when(F.col("__n") < min_training, F.lit(False))
               .when(F.col("stddev") == 0, flat)
               .otherwise(F.coalesce(outlier, F.lit(False))))
    return scored.withColumn("z", z).withColumn("is_anomaly", F.coalesce(anomaly, F.lit(False))).drop("__n")


def volume_anomalies(df: DataFrame, time_col: str, metric: str = "row_count") -> DataFrame:
    """Daily row counts, with 0 for empty days inside the observed range, scored."""
    daily = df.groupBy(F.col(time_col).cast("date").alias("bucket")).agg(F.count(F.lit(1)).alias("value"))
    days = date_spine(df, time_col, "bucket")
    series = days.join(daily, "bucket", "left").select(
        F.lit(metric).alias("metric"), "bucket", F.coalesce("value", F.lit(0)).alias("value"))
    return score_series(series)


def _seconds_between(later: str, earlier: str):
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return (micros(later) - micros(earlier)) / 1e6


def freshness_anomalies(df: DataFrame, time_col: str, metric: str = "max_gap_seconds",
                        slice_unit: str = "minute") -> DataFrame:
    """The day's longest silence between consecutive timestamps, scored for rises only.

    Rows are cut into short time slices. Gaps inside a slice come from a
    ``lag`` partitioned by slice (a hot day spreads over many tasks); the gap
    across slices is each slice's first value minus the previous non-empty
    slice's last value, computed on the small per-slice min/max table. A
    silence spanning empty days counts on the next day with rows.
    """
    ts = F.col(time_col)
    base = df.where(ts.isNotNull()).select(ts.alias("__t"), F.date_trunc(slice_unit, ts).alias("__s"))
    inner = (base.withColumn("__prev", F.lag("__t").over(Window.partitionBy("__s").orderBy("__t")))
             .where(F.col("__prev").isNotNull())
             .groupBy(F.col("__t").cast("date").alias("bucket"))
             .agg(F.max(_seconds_between("__t", "__prev")).alias("gap")))
    slices = base.groupBy("__s").agg(F.min("__t").alias("__first"), F.max("__t").alias("__last"))
    across = (slices.withColumn("__prev", F.lag("__last").over(Window.orderBy("__s")))
              .where(F.col("__prev").isNotNull())
              .select(F.col("__first").cast("date").alias("bucket"),
                      _seconds_between("__first", "__prev").alias("gap")))
    daily = inner.unionByName(across).groupBy("bucket").agg(F.max("gap").alias("value"))
    return score_series(daily.select(F.lit(metric).alias("metric"), "bucket", "value"), high_only=True)


def column_anomalies(df: DataFrame, time_col: str, col: str,
                     metrics: Sequence[str] = ("null_count",)) -> DataFrame:
    """Daily column metrics (``null_count``, ``null_share``, ``average``, ``max``), scored.

    One aggregate computes every metric per day; the result is unpivoted so
    each metric is scored against its own history.
    """
    exprs = {
        "null_count": F.count_if(F.col(col).isNull()).cast("double"),
        "null_share": F.try_divide(F.count_if(F.col(col).isNull()), F.count(F.lit(1))).cast("double"),
        "average": F.avg(F.col(col)).cast("double"),
        "max": F.max(F.col(col)).cast("double"),
    }
    daily = df.groupBy(F.col(time_col).cast("date").alias("bucket")).agg(
        *[exprs[m].alias(m) for m in metrics])
    series = daily.unpivot("bucket", list(metrics), "metric", "value")
    return score_series(series)


@dataclass(frozen=True)
class FreshnessRule:
    """Freshness rule of one source table; thresholds in hours, None when not set."""

    source_name: str
    table_name: str
    loaded_at: str
    warn_after_hours: float | None = None
    error_after_hours: float | None = None


def source_freshness(sources: Sequence[tuple[FreshnessRule, DataFrame]],
                     as_of: dt.datetime | str) -> DataFrame:
    """Grade each table's newest ``loaded_at`` against its rule at ``as_of``.

    Strictly older than a threshold trips it; an empty or all-NULL table takes
    the worst configured grade. One aggregate per table.
    """
    as_of_ts = moment(as_of)
    parts = []
    for rule, df in sources:
        newest = df.agg(F.max(F.expr(rule.loaded_at).cast("timestamp_ntz")).alias("max_loaded_at"))
        age = ((F.unix_micros(as_of_ts.cast("timestamp"))
                - F.unix_micros(F.col("max_loaded_at").cast("timestamp"))) / 3.6e9)
        worst = "error" if rule.error_after_hours is not None else (
            "warn" if rule.warn_after_hours is not None else "pass")
        status = F.when(F.col("max_loaded_at").isNull(), F.lit(worst))
        if rule.error_after_hours is not None:
            status = status.when(F.col("age_hours") > rule.error_after_hours, F.lit("error"))
        if rule.warn_after_hours is not None:
            status = status.when(F.col("age_hours") > rule.warn_after_hours, F.lit("warn"))
        status = status.otherwise(F.lit("pass"))
        parts.append(newest.select(
            F.lit(rule.source_name).alias("source_name"), F.lit(rule.table_name).alias("table_name"),
            "max_loaded_at", age.cast("double").alias("age_hours"),
        ).withColumn("status", status))
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_history(results: DataFrame, as_of: dt.datetime | str, days_back: int = 7) -> DataFrame:
    """Per check over recent runs: the latest status and pass, warn and error counts.

    ``results`` is the accumulated log of check and freshness results with
    ``run_at, model, check, column, status``. All runs in ``(as_of - days_back,
    as_of]`` count.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    lo = as_of - dt.timedelta(days=days_back)
    keys = ["model", "check", "column"]
    recent = results.where((F.col("run_at") > moment(lo))
                              & (F.col("run_at") <= moment(as_of)))
    return recent.groupBy(*keys).agg(
        F.max_by("status", "run_at").alias("latest_status"),
        F.max("run_at").alias("latest_run_at"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "pass").alias("pass_count"),
        F.count_if(F.col("status") == "warn").alias("warn_count"),
        F.count_if(F.col("status") == "error").alias("error_count"),
    )


def row_count_history(runs: DataFrame, as_of: dt.datetime | str, days_back: int = 7) -> DataFrame:
    """Row count per model and run with the change from the previous run and the latest marked.

    ``runs`` holds ``model, run_at, row_count``. The change looks back past
    the window's start; only runs in ``(as_of - days_back, as_of]`` are returned.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    lo = as_of - dt.timedelta(days=days_back)
    w = Window.partitionBy("model").orderBy("run_at")
    changed = runs.withColumn("change", F.col("row_count") - F.lag("row_count").over(w))
    inside = changed.where((F.col("run_at") > moment(lo))
                              & (F.col("run_at") <= moment(as_of)))
    last = F.max("run_at").over(Window.partitionBy("model"))
    return inside.withColumn("is_latest", F.col("run_at") == last).select(
        "model", F.col("run_at").cast("timestamp_ntz").alias("run_at"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("change").cast("bigint").alias("change"), "is_latest")

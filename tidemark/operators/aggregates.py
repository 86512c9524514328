"""Conditional aggregation: one column per listed value, in a single pass.

``sum(when(col == v, ...))`` per value keeps the whole pivot in one hash
aggregate with a map-side partial step, so a hot key is pre-combined in every
task before the shuffle. ``groupBy().pivot()`` without values would need an
extra job to discover them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalars import period_start


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def safe_column_name(value: Any) -> str:
    """Lower-case a value and turn runs of non-alphanumerics into ``_``."""
    return re.sub(r"[^0-9a-z]+", "_", str(value).strip().lower()).strip("_")


def count_by_values(df: DataFrame, keys: str | Sequence[str], col: str, values: Sequence[Any],
                    suffix: str = "", names: Sequence[str] | None = None) -> DataFrame:
    """One count column per listed value (``<value><suffix>``); 0, never NULL, when absent."""
    names = list(names) if names is not None else [f"{v}{suffix}" for v in values]
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    return df.groupBy(*_names(keys)).agg(*aggs)


def sum_by_values(df: DataFrame, keys: str | Sequence[str], amount: str, col: str,
                  values: Sequence[Any], names: Sequence[str] | None = None) -> DataFrame:
    """One ``<value>_amount`` sum per listed value; other rows add 0.

    A sum is NULL only when every row of the group matches and has a NULL
    amount.
    """
    names = list(names) if names is not None else [f"{v}_amount" for v in values]
    aggs = [F.sum(F.when(F.col(col) == F.lit(v), F.col(amount)).otherwise(F.lit(0))).alias(n)
            for v, n in zip(values, names)]
    return df.groupBy(*_names(keys)).agg(*aggs)


def count_by_period(df: DataFrame, time_col: str, col: str, values: Sequence[Any],
                    grain: str = "month", prefix: str = "",
                    period_col: str | None = None) -> DataFrame:
    """Counts per period and listed value, with safe names: ``San Francisco`` -> ``san_francisco_count``."""
    period_col = period_col or f"reported_{grain}"
    names = [f"{prefix}{safe_column_name(v)}_count" for v in values]
    with_period = df.withColumn(period_col, period_start(time_col, grain))
    return count_by_values(with_period, period_col, col, values, names=names)


def pivot(df: DataFrame, keys: str | Sequence[str], col: str, agg: Column | str,
          values: Sequence[Any] | None = None) -> DataFrame:
    """Rows to columns with any aggregate, such as a sum or a ratio of two counts.

    ``agg`` is an aggregate expression, as a ``Column`` or SQL text. Each cell is the
    aggregate over the matching rows only, NULL when none match. Spark first
    aggregates by key and value, then moves the results to columns, so a hot key is
    combined in the map tasks. Without ``values`` the distinct non-NULL values are
    discovered and sorted; past ``spark.sql.pivotMaxValues`` that fails rather than
    bring an unbounded set to the driver.
    """
    if values is None:
        most = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues", "10000"))
        found = df.where(F.col(col).isNotNull()).select(col).distinct().limit(most + 1).collect()
        if len(found) > most:
            raise ValueError(f"pivot column {col!r} has more than {most} distinct values; pass values")
        values = sorted(r[0] for r in found)
    cells = df.groupBy(*_names(keys)).pivot(col, list(values)).agg(F.expr(agg) if isinstance(agg, str) else agg)
    return cells.select(*_names(keys), *[F.col(f"`{v}`") for v in values])


def active_fee_total(contracts: DataFrame, key: str = "customer_id", fee: str = "monthly_fee_eur",
                     status_col: str = "status") -> DataFrame:
    """Per customer with an active contract: their count and summed monthly fee."""
    active = contracts.where(F.col(status_col) == F.lit("active"))
    return active.groupBy(key).agg(
        F.count(F.lit(1)).alias("active_contracts"),
        F.sum(fee).cast("decimal(20,2)").alias("active_fee_eur"),
    )

"""Top-1 per key and duplicate flagging.

``row_number() == 1`` over a key is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each
map task forwards at most one row per key: a key holding a third of all
rows does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Cols = str | Sequence[str]


def _names(cols: Cols | None) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def _window(keys: Cols, order_by: Cols, tiebreak: Cols | None, descending: bool):
    order: list[Column] = [
        F.desc_nulls_last(c) if descending else F.asc_nulls_last(c) for c in _names(order_by)
    ]
    order += [F.asc_nulls_last(c) for c in _names(tiebreak)]
    return Window.partitionBy(*_names(keys)).orderBy(*order)


def first_per_key(df: DataFrame, keys: Cols, order_by: Cols, tiebreak: Cols | None = None) -> DataFrame:
    """Keep the whole earliest row per key; NULL order values lose.

    ``tiebreak`` columns (ascending) make the pick repeatable among ties.
    """
    w = _window(keys, order_by, tiebreak, descending=False)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(df: DataFrame, keys: Cols, order_by: Cols, tiebreak: Cols | None = None) -> DataFrame:
    """Keep the whole latest row per key; NULL order values lose."""
    w = _window(keys, order_by, tiebreak, descending=True)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def flag_duplicates(df: DataFrame, keys: Cols, order_by: Cols, tiebreak: Cols | None = None) -> DataFrame:
    """Keep every row; add ``rn`` (1, 2, ... per key, earliest first) and ``is_duplicate``.

    Rows are numbered within a key and order value, after the number of rows with
    earlier values, so a key with very many rows (such as a missing one) is
    spread over tasks by its order values.
    """
    at = [*_names(keys), *_names(order_by)]
    order = [F.asc_nulls_last(f"__at{i}") for i in range(len(_names(keys)), len(at))]
    earlier = (Window.partitionBy(*(f"__at{i}" for i in range(len(_names(keys))))).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    counts = (df.groupBy(*(F.col(c).alias(f"__at{i}") for i, c in enumerate(at))).agg(F.count("*").alias("__n"))
              .withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__at{i}")) for i, c in enumerate(at)])
    within = F.row_number().over(_window(at, [], tiebreak or at[:1], descending=False))
    return (df.withColumn("__rn", within).join(counts, same)
            .withColumn("rn", (F.col("__rn") + F.col("__before")).cast("int")).withColumn("is_duplicate", F.col("rn") > 1)
            .drop("__rn", "__before", *(f"__at{i}" for i in range(len(at)))))


def distinct_rows(df: DataFrame, keys: Cols | None = None) -> DataFrame:
    """Drop repeated rows (or rows repeated on ``keys``); partial dedup runs before the shuffle."""
    return df.dropDuplicates(_names(keys)) if keys else df.distinct()

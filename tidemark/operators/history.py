"""Past states and validity ranges of records that arrive as a feed of changes.

A feed holds whole records with the moment each became as it is shown. Rows may
be repeated and in any order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import moment
from tidemark.operators.dedup import latest_per_key


def states_at(feed: DataFrame, key: str, changed_at: str, moments: Sequence[dt.datetime],
              inclusive: bool = False, name: str = "as_of") -> DataFrame:
    """The state of every record at several moments, in one pass over the feed.

    A state is the record's last row before the moment, or also at it if
    ``inclusive``. Each row first goes to the earliest moment that sees it, where only
    the last one per record is kept, before the shuffle already; it is then spread
    over the moments up to the next such row. Records not seen yet are absent.
    ``moments`` must ascend; column ``name`` tells them apart.
    """
    at = [moment(m) for m in moments]
    unseen = [F.col(changed_at) > m if inclusive else F.col(changed_at) >= m for m in at]
    first = reduce(Column.__add__, [u.cast("int") for u in unseen])
    last = latest_per_key(feed.withColumn("__first", first).where(F.col("__first") < len(at)), [key, "__first"], changed_at)
    following = F.lead("__first", 1, len(at)).over(Window.partitionBy(key).orderBy("__first"))
    return (last.withColumn("__until", following)
            .withColumn(name, F.explode(F.slice(F.array(*at), F.col("__first") + 1, F.col("__until") - F.col("__first"))))
            .drop("__first", "__until"))


def _neighbour(rows: DataFrame, key: str, at: str, value: Column, previous: bool) -> DataFrame:
    """Add ``__near``: ``value`` in the previous or next row of the record, NULL at the end.

    Rows are ordered within a record and month, and only one row per record and month
    is ordered across months, so a record with very many changes is spread over tasks.
    """
    def order(column: str) -> Column:
        return F.asc(column) if previous else F.desc(column)

    rows = rows.withColumn("__month", F.trunc(at, "month")).withColumn("__value", F.struct(value.alias("v")))
    edges = (rows.groupBy(F.col(key).alias("__key"), F.col("__month").alias("__of"))
             .agg((F.max_by if previous else F.min_by)("__value", at).alias("__edge"))
             .withColumn("__beyond", F.lag("__edge").over(Window.partitionBy("__key").orderBy(order("__of")))))
    within = F.lag("__value").over(Window.partitionBy(key, "__month").orderBy(order(at)))
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.col("__month") == F.col("__of"))
    return (rows.withColumn("__within", within).join(edges, same)
            .withColumn("__near", F.coalesce("__within", "__beyond"))
            .drop("__month", "__value", "__key", "__of", "__edge", "__beyond", "__within"))


def validity_ranges(feed: DataFrame, key: str, changed_at: str) -> DataFrame:
    """One row per version of a record, with ``valid_from``, ``valid_to`` and ``is_current``.

    Neighbouring rows that agree in every column but ``changed_at`` are one version,
    NULL equal to NULL; a value that returns later starts a new one. ``valid_to`` is
    the start of the next version and NULL for the current one, so a record's versions
    leave no gap and never overlap. Rows with the same key and moment count once.
    """
    columns = [c for c in feed.columns if c != changed_at]
    record = F.struct(*columns)
    rows = _neighbour(feed.dropDuplicates([key, changed_at]), key, changed_at, record, previous=True)
    starts = rows.where(F.col("__near").isNull() | ~F.col("__near.v").eqNullSafe(record)).drop("__near")
    return _neighbour(starts, key, changed_at, F.col(changed_at), previous=False).select(
        *columns, F.col(changed_at).alias("valid_from"), F.col("__near.v").alias("valid_to"), F.col("__near").isNull().alias("is_current"))

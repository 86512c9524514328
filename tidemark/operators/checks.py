"""Data-quality checks.

A check returns its offending rows and passes when none come back. NULL
handling follows SQL constraints: an unknown value is no violation, unless
the check is about NULLs.

:func:`violations` finds the offending rows of a whole suite at once: each table
is scanned one time for all its checks, and every row is tagged with the checks
that it fails or whose values it holds. Only checks for repeats read a stored table
again, for their own columns. A summary only counts what was found.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# ---------------------------------------------------------------- row checks

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value occurring more than once, with ``n_records``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[Any]) -> DataFrame:
    """Each non-NULL value outside ``values``, with ``n_records``."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` is missing from ``parent.field_name``."""
    keys = parent.select(F.col(field_name).alias("__parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("__parent_key"), "left_anti")


def check_expression(df: DataFrame, expression: str, col: str | None = None) -> DataFrame:
    """Rows where the SQL expression is false; NULL passes.

    With ``col`` the expression continues the column name, e.g.
    ``col="due_date", expression=">= invoice_date"``.
    """
    text = f"{col} {expression}" if col else expression
    return df.where(~F.expr(text))


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each combination of ``cols`` occurring more than once; NULLs group together."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_positive_or_credited(df: DataFrame, col: str, status_col: str = "status") -> DataFrame:
    """Rows with a negative amount whose status is not ``credited``; zero and NULLs pass."""
    return df.where((F.col(col) < 0) & (F.col(status_col) != F.lit("credited")))


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows with ``col <= 0``; zero fails, NULL passes."""
    return df.where(F.col(col) <= 0)


def check_not_empty_string(df: DataFrame, col: str, trim: bool = True) -> DataFrame:
    """Rows whose text is empty (after trimming outer spaces); NULL passes."""
    c = F.trim(F.col(col)) if trim else F.col(col)
    return df.where(c == F.lit(""))


def check_at_least_one(df: DataFrame, col: str) -> DataFrame:
    """One row (``column``, ``non_null_values`` = 0) if ``col`` holds no value at all."""
    counted = df.agg(F.count(F.col(col)).alias("non_null_values"))
    return counted.where(F.col("non_null_values") == 0).select(
        F.lit(col).alias("column"), F.col("non_null_values"))


def check_query(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Rows returned by a one-off SQL check; frames are bound as ``{name}``."""
    return spark.sql(sql, **frames)


def custom_check(fn: Callable[..., DataFrame], df: DataFrame, col: str, **params: Any) -> DataFrame:
    """Run a user-written check ``fn(df, col, **params) -> failing rows`` like a built-in."""
    return fn(df, col, **params)


# ------------------------------------------------------------------- suites

@dataclass(frozen=True)
class Check:
    """One declared check on a model column.

    ``kind`` is one of ``not_null``, ``unique``, ``accepted_values``,
    ``relationships``, ``expression_is_true``, ``unique_combination_of_columns``,
    ``is_positive_or_credited``, ``positive``, ``not_empty_string``,
    ``at_least_one`` or ``custom``.
    """

    model: str
    kind: str
    column: str
    severity: str = "error"
    params: dict = field(default_factory=dict)

    @property
    def failures_name(self) -> str:
        col = self.column.replace(",", "_")
        return f"{self.kind}_{self.model}_{col}"


def _row_condition(c: Check) -> Column | None:
    """Per-row failure condition of checks that look at one row alone; None for others."""
    col = F.col(c.column.split(",")[0])
    if c.kind == "not_null":
        return col.isNull()
    if c.kind == "expression_is_true":
        return ~F.expr(f"{c.column} {c.params['expression']}")
    if c.kind == "is_positive_or_credited":
        return (col < 0) & (F.col(c.params.get("status_col", "status")) != F.lit("credited"))
    if c.kind == "positive":
        return col <= 0
    if c.kind == "not_empty_string":
        return F.trim(col) == F.lit("")
    return None


def failing_rows(c: Check, models: dict[str, DataFrame]) -> DataFrame:
    """The offending rows of one check."""
    df = models[c.model]
    p = c.params
    if c.kind == "not_null":
        return check_not_null(df, c.column)
    if c.kind == "unique":
        return check_unique(df, c.column)
    if c.kind == "accepted_values":
        return check_accepted_values(df, c.column, p["values"])
    if c.kind == "relationships":
        return check_relationships(df, c.column, models[p["to"]], p["field"])
    if c.kind == "expression_is_true":
        return check_expression(df, p["expression"], c.column)
    if c.kind == "unique_combination_of_columns":
        return check_unique_combination(df, c.column.split(","))
    if c.kind == "is_positive_or_credited":
        return check_positive_or_credited(df, c.column, p.get("status_col", "status"))
    if c.kind == "positive":
        return check_positive(df, c.column)
    if c.kind == "not_empty_string":
        return check_not_empty_string(df, c.column)
    if c.kind == "at_least_one":
        return check_at_least_one(df, c.column)
    if c.kind == "custom":
        return custom_check(p["fn"], df, c.column, **p.get("kwargs", {}))
    raise ValueError(f"unknown check kind {c.kind!r}")


#: Kinds that look at how often a value occurs, not at single rows.
_VALUE_KINDS = ("unique", "accepted_values", "unique_combination_of_columns")
#: Kinds that look for values held by more than one row.
_REPEAT_KINDS = ("unique", "unique_combination_of_columns")


def _tag(i: int, c: Check, key: str) -> Column:
    """What check ``i`` notes of a row that concerns it; NULL for other rows."""
    columns = c.column.split(",")
    held = F.array(*[F.col(name).cast("string") for name in columns]).alias("held")
    if c.kind in _VALUE_KINDS:
        concerned = F.lit(True) if len(columns) > 1 else F.col(c.column).isNotNull()
        if c.kind == "accepted_values":
            concerned &= ~F.col(c.column).isin(list(c.params["values"]))
        row_id, row = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    else:
        concerned = (F.col(c.column).isNotNull() & F.col(f"__parent{i}").isNull() if c.kind == "relationships"
                     else _row_condition(c))
        # a row of its own, also among equal ones
        row_id, row = F.col(key).cast("string"), F.monotonically_increasing_id()
    return F.when(concerned, F.struct(F.lit(i).alias("check"), row.alias("row"), row_id.alias("row_id"), held))


def _table_violations(items: list[tuple[int, Check]], models: dict[str, DataFrame]) -> DataFrame:
    """The offending rows and values of all checks on one table, in one scan and at most one shuffle."""
    df = models[items[0][1].model]
    key = df.columns[0]
    for i, c in items:
        if c.kind == "relationships":
            parents = models[c.params["to"]].select(F.col(c.params["field"]).alias(f"__parent{i}")).distinct()
            df = df.join(parents, F.col(c.column) == F.col(f"__parent{i}"), "left")
    tagged = df.select(F.explode(F.array(*[_tag(i, c, key) for i, c in items])).alias("t")).where("t is not null").select("t.*")
    if any(c.kind in _VALUE_KINDS for _, c in items):
        counted = tagged.groupBy("check", "row", "row_id", "held").agg(F.count("*").alias("n_records"))
    else:  # each failing row counts for itself
        counted = tagged.withColumn("n_records", F.lit(1).cast("bigint"))
    repeats = [i for i, c in items if c.kind in _REPEAT_KINDS]
    return counted.where((F.col("n_records") > 1) | ~F.col("check").isin(repeats)).select(
        "check", "row_id", F.when(F.size("held") > 1, F.array_join("held", ",", "")).otherwise(F.col("held")[0]).alias("value"), "n_records")


def _repeated_values(i: int, c: Check, df: DataFrame) -> DataFrame:
    """The repeated values of one check, found by grouping nothing but its columns."""
    columns = c.column.split(",")
    held = df.select(*[F.col(name).cast("string").alias(f"held{n}") for n, name in enumerate(columns)])
    if len(columns) == 1:
        held = held.where("held0 is not null")
    value = F.array_join(F.array(*held.columns), ",", "") if len(columns) > 1 else F.col("held0")
    return held.groupBy(*held.columns).agg(F.count("*").alias("n_records")).where("n_records > 1").select(
        F.lit(i).alias("check"), F.lit(None).cast("string").alias("row_id"), value.alias("value"), "n_records")


def violations(checks: Sequence[Check], models: dict[str, DataFrame], stored: Collection[str] = ()) -> DataFrame:
    """``check, row_id, value, n_records``: what fails each check, by its place in ``checks``.

    Checks of single rows give one row per failing row: the value of the table's
    first column, the tested value, and 1. Checks of values give one row per failing
    value with the number of rows that hold it. Custom and other one-off checks give
    their own rows as JSON in ``value``.

    Nearly every row of a sound table holds a value of its own, and tasks keep all
    values they group in memory. So checks for repeats in the models named in ``stored``,
    which are cheap to read again, each group their own columns. In other models one
    scan serves all checks, as reading these twice would compute them twice.
    """
    by_model: dict[str, list[tuple[int, Check]]] = {}
    parts = []
    for i, c in enumerate(checks):
        if c.kind in _REPEAT_KINDS and c.model in stored:
            parts.append(_repeated_values(i, c, models[c.model]))
        elif c.kind in _VALUE_KINDS or c.kind == "relationships" or _row_condition(c) is not None:
            by_model.setdefault(c.model, []).append((i, c))
        else:
            parts.append(failing_rows(c, models).select(
                F.lit(i).alias("check"), F.lit(None).cast("string").alias("row_id"),
                F.to_json(F.struct("*")).alias("value"), F.lit(1).cast("bigint").alias("n_records")))
    return reduce(DataFrame.union, [*(_table_violations(items, models) for items in by_model.values()), *parts])


def faulty_columns(checks: Sequence[Check]) -> Column:
    """Columns in which a row fails ``checks`` of one table by itself, in alphabetical order; empty for a sound row.

    Checks that compare rows with others find nothing here.
    """
    found = []
    for c in checks:
        fails = ~F.col(c.column).isin(list(c.params["values"])) if c.kind == "accepted_values" else _row_condition(c)
        if fails is not None:
            found.append(F.when(fails, F.lit(c.column)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))) if found else F.array().cast("array<string>")


def summarize(spark: SparkSession, checks: Sequence[Check], failures: dict[int, int], warn_error: bool = False) -> DataFrame:
    """Summary of a check run: ``model, check, column, severity, failures, status``.

    ``failures`` counts the offending rows by the check's place in ``checks``.
    ``status`` is ``pass`` at zero failures, else the check's severity;
    ``warn_error`` gives failed warnings the status ``error``.
    """
    rows = [(c.model, c.kind, c.column, c.severity, failures.get(i, 0),
             "pass" if not failures.get(i) else "error" if warn_error else c.severity) for i, c in enumerate(checks)]
    return spark.createDataFrame(rows, "model string, check string, column string, severity string, failures bigint, status string")


def run_checks(checks: Sequence[Check], models: dict[str, DataFrame], warn_error: bool = False) -> DataFrame:
    """:func:`summarize` a check suite without storing the offending rows."""
    counts = violations(checks, models).groupBy("check").count().collect()
    return summarize(models[next(iter(models))].sparkSession, checks, dict(counts), warn_error)

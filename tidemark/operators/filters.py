"""Row filters, projections, defaults, environment-dependent caps and sampling."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalars import moment

ENVIRONMENTS = ("dev", "test", "prod")


def standardize(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Rename, cast and order columns in one projection: output name -> expression."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in columns.items()])


def select_except(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep every column but the listed ones; names the frame lacks are ignored."""
    return df.drop(*[c for c in exclude if c in df.columns])


def active_contracts(contracts: DataFrame, min_start_date: dt.date | str | None = None,
                     status_col: str = "status", start_col: str = "start_date") -> DataFrame:
    """Contracts whose status is exactly ``active``; from ``min_start_date`` on when given."""
    cond = F.col(status_col) == F.lit("active")
    if min_start_date is not None:
        cond = cond & (F.col(start_col) >= F.lit(min_start_date).cast("date"))
    return contracts.where(cond)


def filter_invoices(invoices: DataFrame, include_credited: bool = True,
                    status_col: str = "status") -> DataFrame:
    """With ``include_credited`` off, keep status not ``credited`` (NULL status drops too)."""
    if include_credited:
        return invoices
    return invoices.where(F.col(status_col) != F.lit("credited"))


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace NULLs in the listed columns with their defaults; other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def _as_of_ts(as_of: dt.datetime | dt.date | str | None) -> Column:
    if as_of is None:
        return F.localtimestamp()
    return moment(as_of)


def filter_recent(df: DataFrame, date_col: str, env: str = "dev", dev_days: int = 7,
                  test_days: int = 30, as_of: dt.datetime | str | None = None,
                  extra_windows: Mapping[str, int] | None = None) -> DataFrame:
    """Keep rows with ``date_col >= as_of - N days`` in dev (N=dev_days) and test.

    Production keeps everything; an unknown environment raises before any
    data is read. There is no upper bound. The cut-off is a constant, so the
    comparison reaches the Parquet scan as a pushed filter.
    """
    windows = {"dev": dev_days, "test": test_days, **(extra_windows or {})}
    if env == "prod":
        return df
    if env not in windows:
        raise ValueError(f"unknown environment {env!r}")
    days = windows[env]
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    cutoff = moment(as_of - dt.timedelta(days=days)) if as_of is not None else (
        _as_of_ts(None) - F.make_dt_interval(F.lit(days)))
    return df.where(F.col(date_col) >= cutoff.cast("timestamp_ntz"))


def filter_recent_checked(table: Callable[[], DataFrame], date_col: str, env_var: str, dev_days: int = 7,
                          test_days: int = 30, ci_days: int = 1,
                          allowed: Sequence[str] = ("dev", "test", "prod"),
                          as_of: dt.datetime | str | None = None,
                          environ: Mapping[str, str] | None = None) -> DataFrame:
    """:func:`filter_recent` with the environment read from variable ``env_var``.

    The value must be in ``allowed`` and every day count a positive integer;
    ``ci`` gets a ``ci_days`` window when allowed. ``table`` opens the data, which
    happens only once all checks have passed.
    """
    env = (environ if environ is not None else os.environ).get(env_var)
    if env is None or env not in allowed:
        raise ValueError(f"{env_var}={env!r} is not one of {tuple(allowed)}")
    for label, n in (("dev_days", dev_days), ("test_days", test_days), ("ci_days", ci_days)):
        if isinstance(n, bool) or not isinstance(n, int) or n <= 0:
            raise ValueError(f"{label} must be a positive integer, got {n!r}")
    extra = {"ci": ci_days} if "ci" in allowed else {}
    return filter_recent(table(), date_col, env, dev_days, test_days, as_of, extra)


def limit_for_env(df: DataFrame, env: str, n: int = 500, envs: Sequence[str] = ("dev",),
                  order_by: str | Sequence[str] | None = None) -> DataFrame:
    """Cap rows to ``n`` in the listed environments; ``order_by`` makes the cap repeatable.

    An ordered cap plans as ``TakeOrderedAndProject``: each task keeps its own
    top ``n`` and only those reach the final merge.
    """
    if env not in envs:
        return df
    if order_by is not None:
        cols = [order_by] if isinstance(order_by, str) else list(order_by)
        df = df.orderBy(*[F.asc_nulls_last(c) for c in cols])
    return df.limit(n)


def md5_bucket(key: Column | str, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 from the first 8 hex digits of the key's MD5 digest.

    The digest of the UTF-8 text is engine-independent, so the same key
    lands in the same bucket on any engine or partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    head = F.conv(F.substring(F.md5(k.cast("string")), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets))


def sample_rows(df: DataFrame, percent: float = 10, limit: int = 1000, method: str = "random",
                key: str | None = None, seed: int | None = None) -> DataFrame:
    """Take about ``percent`` percent of the rows (a percentage, not a fraction).

    ``random`` keeps each row independently (Bernoulli, per partition, so the
    same seed and partitioning repeat the sample); ``hash`` keeps rows whose
    key falls in the lowest ``percent`` of 100 MD5 buckets, repeatable on any
    engine; ``limit`` takes ``limit`` rows.
    """
    if method == "random":
        return df.sample(withReplacement=False, fraction=percent / 100.0, seed=seed)
    if method == "hash":
        if key is None:
            raise ValueError("hash sampling needs a key column")
        return df.where(md5_bucket(key) < F.lit(percent))
    if method == "limit":
        return df.limit(limit)
    raise ValueError(f"unknown sampling method {method!r}")

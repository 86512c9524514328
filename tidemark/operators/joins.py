"""Enrichment joins: lookups, one-row-per-key attachment, semi/anti matches, validity ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import first_per_key, latest_per_key

On = str | Sequence[str] | Mapping[str, str]


def _pairs(on: On) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    if isinstance(on, Mapping):
        return list(on.items())
    return [(c, c) for c in on]


def _renamed_right(right: DataFrame, on: On, columns: Mapping[str, str] | Sequence[str]):
    """Project the right side to its keys (aliased) plus the wanted columns, renamed."""
    cols = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    keys = _pairs(on)
    key_alias = {r: f"__key{i}" for i, (_l, r) in enumerate(keys)}
    proj = [F.col(r).alias(key_alias[r]) for _l, r in keys]
    proj += [F.col(src).alias(dst) for dst, src in cols.items()]
    return right.select(*proj), [(l, key_alias[r]) for l, r in keys], list(cols)


def enrich(
    left: DataFrame,
    right: DataFrame,
    on: On,
    columns: Mapping[str, str] | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add columns from a lookup table; ``on`` maps left key to right key.

    ``columns`` maps output name to right column (or lists names kept as is).
    Unmatched left rows get NULLs in a left join. Only the listed columns
    cross the shuffle.
    """
    r, keys, added = _renamed_right(right, on, columns)
    cond: Column | None = None
    for lk, rk in keys:
        c = F.col(lk) == F.col(rk)
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.drop(*[rk for _lk, rk in keys])


def enrich_with_one(
    left: DataFrame,
    right: DataFrame,
    on: On,
    order_by: str | Sequence[str],
    columns: Mapping[str, str] | Sequence[str],
    latest: bool = False,
    tiebreak: str | Sequence[str] | None = None,
) -> DataFrame:
    """Reduce ``right`` to its first (or latest) row per key, then left-join it.

    The left row count never changes. The right side is reduced before the
    join, so the join sees at most one row per key.
    """
    rkeys = [r for _l, r in _pairs(on)]
    pick = latest_per_key if latest else first_per_key
    reduced = pick(right.where(F.col(rkeys[0]).isNotNull()), rkeys, order_by, tiebreak)
    return enrich(left, reduced, on, columns, how="left")


def match_rows(left: DataFrame, right: DataFrame, on: On, exists: bool = True) -> DataFrame:
    """Keep left rows with a match in ``right`` (semi join) or without one (anti join).

    NULL keys never match, so an anti join keeps them.
    """
    pairs = _pairs(on)
    r = right.select(*[F.col(rk).alias(f"__m{i}") for i, (_l, rk) in enumerate(pairs)]).distinct()
    cond: Column | None = None
    for i, (lk, _rk) in enumerate(pairs):
        c = F.col(lk) == F.col(f"__m{i}")
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_semi" if exists else "left_anti")


def join_valid_version(
    facts: DataFrame,
    versions: DataFrame,
    on: On,
    at: str,
    columns: Mapping[str, str] | Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    fact_key: str | Sequence[str] | None = None,
) -> DataFrame:
    """Attach the version in force on ``facts.at``: ``valid_from <= at <= valid_to``.

    A NULL ``valid_to`` is open-ended. When versions overlap, the one with the
    latest ``valid_from`` wins. Facts without a version keep NULL columns.
    ``fact_key`` (unique per fact row) identifies facts when picking among
    overlapping versions; it defaults to every fact column. Spark broadcasts a
    version table under its byte threshold, and otherwise splits hot keys of the
    shuffle join at run time.
    """
    cols = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    pairs = _pairs(on)
    keep = {f"__v{i}": rk for i, (_l, rk) in enumerate(pairs)}
    v = versions.select(
        *[F.col(rk).alias(a) for a, rk in keep.items()],
        F.col(valid_from).alias("__vf"),
        F.col(valid_to).alias("__vt"),
        *[F.col(src).alias(dst) for dst, src in cols.items()],
    )
    cond = None
    for i, (lk, _rk) in enumerate(pairs):
        c = F.col(lk) == F.col(f"__v{i}")
        cond = c if cond is None else cond & c
    cond = cond & (F.col("__vf") <= F.col(at)) & (F.col("__vt").isNull() | (F.col("__vt") >= F.col(at)))
    joined = facts.join(v, cond, "left")
    fkeys = [fact_key] if isinstance(fact_key, str) else list(fact_key or facts.columns)
    picked = latest_per_key(joined, fkeys, "__vf")
    return picked.drop(*keep, "__vt", "__vf")

"""Sinks: views, full tables, stored check failures, environment schemas,
incremental append and upsert.

Tables are versioned Parquet folders (:mod:`tidemark.sources.versions`) under a
``location`` on shared storage. Every writer returns the table as read back, so
downstream work starts from the stored files instead of recomputing the lineage.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key
from tidemark.sources import catalog, versions
from tidemark.sources.versions import Part, Version

#: Rows of a merged table per key bucket, on average; buckets beyond it are split when next written.
BUCKET_ROWS = 2_000_000
#: Where the offending rows of check runs are kept.
FAILURES = "test_failures"


def table_path(location: str, name: str, schema: str | None = None) -> str:
    base = location.rstrip("/")
    return f"{base}/{schema}/{name}" if schema else f"{base}/{name}"


def write_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` without storing it; the view is recomputed on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, name: str, location: str, partition_by: Sequence[str] = (),
                schema: str | None = None, run_log: str | None = None) -> DataFrame:
    """Store the whole result; a rerun replaces the table, and a failed one leaves it as it was.

    ``partition_by`` lays the folder out by those columns so later filters
    on them prune whole directories. With ``run_log`` (a folder), the row
    count of this write is appended there as ``model, run_at, row_count``;
    it is counted with ``observe`` while the rows are written, so no second
    scan is needed. :func:`tidemark.plans.monitoring.row_count_history`
    reads that log.
    """
    path = table_path(location, name, schema)
    obs = Observation(f"rows_{name}") if run_log else None
    out = df.observe(obs, F.count(F.lit(1)).alias("row_count")) if obs else df
    spark, folder = df.sparkSession, versions.new_folder(path)
    out.write.parquet(folder, partitionBy=list(partition_by) or None)
    if obs is not None:
        count = obs.get["row_count"]
        spark.createDataFrame(
            [(name, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), count)],
            "model string, run_at timestamp_ntz, row_count bigint",
        ).write.mode("append").parquet(run_log)
    before = versions.latest(spark, path)
    return versions.commit(spark, path, Version(df.schema, (Part(folder),), before.number if before else 0))


def write_tables(items: Sequence[tuple[DataFrame, str]], location: str,
                 max_parallel: int = 4, run_log: str | None = None) -> dict[str, DataFrame]:
    """Write independent tables at the same time; returns each as read back.

    Each write is its own Spark job; submitting them from several threads
    lets the scheduler run their stages side by side instead of one table
    after another, which keeps the cluster busy while a small table's last
    tasks finish.
    """
    if len(items) <= 1 or max_parallel <= 1:
        return {name: write_table(df, name, location, run_log=run_log) for df, name in items}
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {name: pool.submit(write_table, df, name, location, run_log=run_log)
                   for df, name in items}
        return {name: f.result() for name, f in futures.items()}


def store_failures(rows: DataFrame, tables: Mapping[int, str], location: str) -> dict[str, int]:
    """Store the offending rows of a check run as one table per failing check.

    ``rows`` has the number of its check in column ``check``, and ``tables`` names
    the table of each number. All are written at once. They replace the tables of
    the run before, so a check that passes has none. Returns the rows of each table.
    """
    spark = rows.sparkSession
    folder = versions.new_folder(f"{location.rstrip('/')}/{FAILURES}")
    rows.hint("rebalance", "check").write.partitionBy("check").parquet(folder)
    found = [int(name.split("=")[1]) for name in versions.names(spark, folder) if name.startswith("check=")]
    counts = spark.read.schema("check int").parquet(folder).groupBy("check").count().collect() if found else []
    schema = rows.drop("check").schema
    parts = {tables[n]: ("", Version(schema, (Part(f"{folder}/check={n}", count),))) for n, count in counts}
    catalog.switch(spark, location, FAILURES, parts, only=True)
    return {name: version.parts[0].rows for name, (_, version) in parts.items()}


def read_failures(spark: SparkSession, location: str, table: str) -> DataFrame:
    """The offending rows of one failing check of the last run."""
    return catalog.find(spark, location, FAILURES, table)[1]


def generate_schema_name(default_schema: str, target: str, custom_schema: str | None = None,
                         is_seed: bool = False) -> str:
    """Schema a model is written to; the first matching rule wins.

    A seed with a custom schema goes to the trimmed custom schema; no custom
    schema gives the default; the ``prod`` target gives
    ``<default>_<custom>``; any other target keeps the default, so
    development builds never scatter into extra schemas.
    """
    if is_seed and custom_schema is not None:
        return custom_schema.strip()
    if custom_schema is None:
        return default_schema
    if target == "prod":
        return f"{default_schema}_{custom_schema.strip()}"
    return default_schema


def publish(df: DataFrame, name: str, location: str, target: str, default_schema: str = "main",
            custom_schema: str | None = None, is_seed: bool = False) -> DataFrame:
    """Store ``df`` for ``target`` in the schema :func:`generate_schema_name` picks, and list it in the catalog.

    :func:`tidemark.sources.readers.read_model` then finds it by name and target.
    Tables of other targets are never touched.
    """
    schema, spark = generate_schema_name(default_schema, target, custom_schema, is_seed), df.sparkSession
    path = f"{location.rstrip('/')}/{target}"
    write_table(df, name, path, schema=schema)
    catalog.switch(spark, location, target, {name: (schema, catalog.built(spark, table_path(path, name, schema)))})
    return catalog.find(spark, location, target, name)[1]


def incremental_append(df: DataFrame, name: str, location: str, cursor: str,
                       full_refresh: bool = False) -> DataFrame:
    """Add only rows whose ``cursor`` is above the stored maximum.

    An empty or missing target takes every row; ``full_refresh`` rebuilds
    the target from ``df``. Rows arriving late with an old cursor value are
    dropped by design: use :func:`incremental_upsert` or the streaming load
    when late rows matter. Only the cursor maximum reaches the driver.
    """
    spark = df.sparkSession
    path = table_path(location, name)
    before = versions.latest(spark, path)
    kept = ()
    if before and not full_refresh:
        kept = before.parts
        # the maximum travels as text, which no time zone of the driver shifts
        high = versions.read(spark, before).agg(F.max(cursor).cast("string")).first()[0]
        if high is not None:
            df = df.where(F.col(cursor) > F.lit(high).cast(before.schema[cursor].dataType))
        df = df.select(*before.schema.names)
    folder = versions.new_folder(path)
    df.write.parquet(folder)
    return versions.commit(spark, path, Version(df.schema, (*kept, Part(folder)), before.number if before else 0))


def replace_part(df: DataFrame, path: str, name: str) -> DataFrame:
    """Store ``df`` as the part ``name`` of the table at ``path``, in place of the one stored before, if any."""
    spark, folder = df.sparkSession, versions.new_folder(path)
    df.write.parquet(folder)
    before = versions.latest(spark, path)
    kept = [part for part in before.parts if part.name != name] if before else []
    return versions.commit(spark, path, Version(df.schema, (*kept, Part(folder, name=name)), before.number if before else 0))


def key_bucket(keys: Sequence[str], depth: int) -> Column:
    """The last ``depth`` bits of the hash of a row's key."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << depth))


def _same(keys: Sequence[str], others: Sequence[str]) -> Column:
    """Whether keys agree, NULL with NULL."""
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(o)) for k, o in zip(keys, others)])


def _touched(df: DataFrame, parts: Sequence[Part], keys: Sequence[str]) -> tuple[tuple[Part, ...], int]:
    """The parts whose buckets hold keys of ``df``, and the number of rows of ``df``."""
    deepest = max((part.depth for part in parts), default=0)
    arrived = dict(df.groupBy(key_bucket(keys, deepest)).count().collect())
    buckets = {(depth, n % (1 << depth)) for depth in {part.depth for part in parts} for n in arrived}
    return tuple(part for part in parts if (part.depth, part.bucket) in buckets), sum(arrived.values())


def stored_rows(ids: DataFrame, path: str, key: str, nulls: bool = True) -> DataFrame | None:
    """Rows of the merged table at ``path`` whose ``key`` is in ``ids``, from their buckets alone; None without a table.

    Without ``nulls`` a NULL finds nothing, and the rows come dealt by their key, so a join on it needn't move them again.
    """
    before, column = versions.latest(ids.sparkSession, path), ids.columns[0]
    if before is None:
        return None
    wanted = ids.select(F.col(column).alias(key)).distinct()
    held = versions.read(ids.sparkSession, Version(before.schema, _touched(wanted, before.parts, [key])[0]))
    return held.join(wanted.withColumnRenamed(key, "__wanted"), _same([key], ["__wanted"]) if nulls else F.col(key) == F.col("__wanted"), "left_semi")


def merge_rows(df: DataFrame, path: str, keys: str | Sequence[str], merge: Callable[[DataFrame, DataFrame], DataFrame],
               full_refresh: bool = False, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Replace the stored rows of the keys' buckets by ``merge(stored, incoming)``.

    Rows are stored by buckets of the hash of their key. Only buckets that ``df``
    has keys for are read and written anew. Once a table holds more than
    ``bucket_rows`` rows a bucket, the buckets written are split, each into as many
    as it takes; the others wait until they are next touched. Rows of a key stay in
    one bucket, which several tasks write if it is large. Of the data, only the
    numbers and sizes of touched buckets reach the Spark driver.
    """
    spark, keys = df.sparkSession, [keys] if isinstance(keys, str) else list(keys)
    before = versions.latest(spark, path)
    stored = before.parts if before and not full_refresh else ()
    schema = before.schema if stored else df.schema
    incoming = df.select(*schema.names).persist()
    try:
        old, arrived = _touched(incoming, stored, keys)
        rows = sum(part.rows for part in stored) + arrived
        depth = max([math.ceil(math.log2(max(1, rows / bucket_rows))), *(part.depth for part in old)])
        folder, written = versions.new_folder(path), Observation()
        (merge(versions.read(spark, Version(schema, old)), incoming).select(*schema.names, key_bucket(keys, depth).alias("__bucket"))
         .hint("rebalance", "__bucket").observe(written, F.count("*").alias("rows"))
         .write.partitionBy("__bucket").parquet(folder))
    finally:
        incoming.unpersist()
    found = [name for name in versions.names(spark, folder) if name.startswith("__bucket=")]
    new = [Part(f"{folder}/{name}", math.ceil(written.get["rows"] / len(found)), depth, int(name.split("=")[1])) for name in found]
    kept = [part for part in stored if part not in old]
    return versions.commit(spark, path, Version(schema, (*kept, *new), before.number if before else 0))


def incremental_upsert(df: DataFrame, name: str, location: str, keys: str | Sequence[str],
                       order_by: str, full_refresh: bool = False, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Merge ``df`` into the target: per key the row with the greatest ``order_by`` wins.

    A NULL ``order_by`` loses to any value; on a tie the incoming row wins.
    See :func:`merge_rows` for how the target is stored.
    """
    def latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        rows = stored.withColumn("__incoming", F.lit(0)).unionByName(incoming.withColumn("__incoming", F.lit(1)))
        return latest_per_key(rows, keys, [order_by, "__incoming"])

    return merge_rows(df, table_path(location, name), keys, latest, full_refresh, bucket_rows)


def replace_rows(df: DataFrame, path: str, keys: str | Sequence[str], bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Replace all stored rows of the keys in ``df`` with ``df``'s rows; add new keys. NULL is a key like any other."""
    keys = [keys] if isinstance(keys, str) else list(keys)

    def swap(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        new = incoming.select(*[F.col(k).alias(f"__new_{k}") for k in keys]).distinct()
        return stored.join(new, _same(keys, new.columns), "left_anti").unionByName(incoming)

    return merge_rows(df, path, keys, swap, bucket_rows=bucket_rows)

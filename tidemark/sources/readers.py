"""Scans: raw tables by logical name, built models, and CSV seeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.schemas import RAW_SCHEMAS, SOURCES
from tidemark.sources import catalog


def read_raw(spark: SparkSession, raw_dir: str, table: str,
             schema: T.StructType | None = None) -> DataFrame:
    """Scan raw table ``table`` stored as Parquet under ``raw_dir``.

    The declared schema of :data:`RAW_SCHEMAS` is applied unless another is
    given, so filters and projections reach the Parquet reader
    (``PushedFilters`` / ``ReadSchema`` in the plan).
    """
    schema = schema or RAW_SCHEMAS.get(table)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{raw_dir.rstrip('/')}/{table}.parquet")


def read_source(spark: SparkSession, raw_dir: str, group: str, table: str,
                schema: str | None = None) -> DataFrame:
    """Scan a raw table by its logical ``(group, table)`` name.

    ``schema`` names the stored location when it differs from the group
    name; stored tables are ``<schema>_<table>`` under ``raw_dir``.
    """
    stored = SOURCES.get((group, table), f"{schema or group}_{table}")
    if schema is not None and schema != group:
        stored = f"{schema}_{table}"
    return read_raw(spark, raw_dir, stored, RAW_SCHEMAS.get(stored))


def read_model(spark: SparkSession, name: str, location: str | None = None, target: str = "prod") -> DataFrame:
    """Read a built model: the table published as ``name`` for ``target``, or without ``location`` a session view.

    The target's catalog knows the schema, so callers need not.
    """
    return catalog.find(spark, location, target, name)[1] if location is not None else spark.table(name)


def load_seed(spark: SparkSession, path: str, schema: T.StructType,
              column_types: Mapping[str, T.DataType] | None = None,
              null_value: str = "", date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Load a CSV seed with a header row and declared column types.

    ``column_types`` overrides single columns of ``schema`` (e.g. keep a code
    as text so leading zeros survive). Types are applied while reading, never
    inferred, and values keep their outer spaces.
    """
    overrides = dict(column_types or {})
    fields = [T.StructField(f.name, overrides.get(f.name, f.dataType), True) for f in schema.fields]
    return (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", null_value)
        .option("emptyValue", null_value)
        .option("dateFormat", date_format)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )

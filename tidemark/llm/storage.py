"""Files that Spark tasks write and read themselves, on storage the cluster shares.

Paths are URIs (``file:///``, ``hdfs://``, ``s3://`` ...). A task writes under a
name of its own, and only the names returned by tasks that succeeded are used,
so a retried or speculative task leaves at most an unused file behind.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_dir


def open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_file(folder: str, suffix: str) -> str:
    """A file name under ``folder`` that no other task attempt uses."""
    filesystem, path = open_fs(folder)
    filesystem.create_dir(path, recursive=True)
    return f"{folder}/part-{uuid.uuid4().hex}{suffix}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Later steps then start from files, so a lost executor costs no recomputation.
    """
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

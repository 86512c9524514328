"""Session helpers shared by jobs: where to keep job state on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints and intermediate folders under it, so the
    folder must be on storage every executor can reach (HDFS, S3, ...).
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = sc.getConf().get("spark.checkpoint.dir")
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def unique_name(prefix: str) -> str:
    """A name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"

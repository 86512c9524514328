"""Shared pieces of the runnable jobs: staged inputs and output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import staging
from tidemark.session import run_dir
from tidemark.sources.readers import read_source

# Staged table name -> (source group, its table, staging function).
STAGED = {
    "customers": ("crm", "customers", staging.stage_customers),
    "contracts": ("crm", "contracts", staging.stage_contracts),
    "invoices": ("billing", "invoices", staging.stage_invoices),
    "payments": ("billing", "payments", staging.stage_payments),
    "activations": ("network", "service_activations", staging.stage_activations),
    "incidents": ("network", "incidents", staging.stage_incidents),
    "products": ("catalog", "products", staging.stage_products),
    "shop_orders": ("shop", "orders", staging.stage_orders),
    "shop_supplies": ("shop", "supplies", staging.stage_supplies),
}

# Fixed evaluation times of the reports, so reruns give the same answer.
REPORT_AS_OF = "2024-12-31 00:00:00"
YEAR_END_AS_OF = "2025-01-01 00:00:00"


def staged(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """The staged form of one raw table (lazy; nothing is read yet)."""
    group, table, fn = STAGED[name]
    return fn(read_source(spark, raw_dir, group, table))


def all_staged(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The seven staged telecom tables by short name."""
    return {n: staged(spark, raw_dir, n) for n in
            ("customers", "contracts", "invoices", "payments", "activations", "incidents", "products")}


def output_dir(spark: SparkSession, job: str, location: str | None) -> str:
    """Where a job writes: the given location, else a fresh folder on shared storage."""
    return location.rstrip("/") if location else run_dir(spark, job)

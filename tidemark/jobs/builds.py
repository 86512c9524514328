"""Whole builds of the entity models and the customer mart, plus the check run and gated build."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import moment
from tidemark.jobs.common import all_staged, output_dir, staged
from tidemark.operators.checks import faulty_columns, summarize, violations
from tidemark.operators.dedup import distinct_rows
from tidemark.operators.relations import changed_rows
from tidemark.plans import entities, marts
from tidemark.plans.quality import STAGED_MODELS, blocking_checks, declared_checks, model_frames
from tidemark.session import unique_name
from tidemark.sources import catalog
from tidemark.sources.readers import read_raw
from tidemark.sources.sinks import (FAILURES, generate_schema_name, publish, read_failures, replace_part, store_failures, table_path,
                                    write_table, write_tables, write_view)

CHECKED_TABLES = ("customers_enriched", "invoice_settlement", "customer_activations", "incidents_enriched")
MODEL_TABLES = (*CHECKED_TABLES, "customer_360")
#: When a row of each staged table came to be.
DATED = {"customers": "created_at", "contracts": "start_date", "invoices": "invoice_date", "payments": "paid_on",
         "activations": "activated_at", "incidents": "reported_at", "products": "valid_from"}


def build_invoice_settlement(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Stage invoices and payments, attach each invoice's earliest payment, write the table.

    A non-NULL invoice or due date that is not a valid ``yyyyMMdd`` date fails
    the run before anything is written.
    """
    out = output_dir(spark, "invoice_settlement", location)
    invoices = write_view(staged(spark, raw_dir, "invoices"), "stg__billing_invoices")
    payments = write_view(staged(spark, raw_dir, "payments"), "stg__billing_payments")
    return write_table(entities.invoice_settlement(invoices, payments), "invoice_settlement", out)


def build_customers_enriched(spark: SparkSession, raw_dir: str, location: str,
                             env: str = "prod") -> DataFrame:
    customers = write_view(staged(spark, raw_dir, "customers"), "stg__crm_customers")
    contracts = write_view(staged(spark, raw_dir, "contracts"), "stg__crm_contracts")
    return write_table(entities.customers_enriched(customers, contracts, env=env),
                       "customers_enriched", location)


def build_customer_360(spark: SparkSession, raw_dir: str, location: str | None = None,
                       target: str = "prod", custom_schema: str | None = "marts") -> DataFrame:
    """Stage customers and contracts, build ``customers_enriched``, publish ``customer_360``.

    Every run is a full rebuild; ``customer_360`` lands in the schema the
    target environment's naming rule picks.
    """
    out = output_dir(spark, "customer_360", location)
    enriched = build_customers_enriched(spark, raw_dir, out)
    return publish(entities.customer_360(enriched), "customer_360", out, target,
                   custom_schema=custom_schema)


def customer_360_by_environment(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Publish the customer mart for test and production, then read each back by name and target.

    The test mart picks only among contracts started since 2022. The result adds the
    ``target`` and the ``schema_name`` that its naming rule chose.
    """
    out = output_dir(spark, "customer_360_by_environment", location)
    customers, contracts = staged(spark, raw_dir, "customers"), staged(spark, raw_dir, "contracts")
    for target, since in (("test", "2022-01-01"), ("prod", None)):
        mart = entities.customer_360(entities.customers_enriched(customers, contracts, since))
        publish(mart, "customer_360", out, target, custom_schema="marts")
    found = [(target, *catalog.find(spark, out, target, "customer_360")) for target in ("test", "prod")]
    return reduce(DataFrame.union, [table.select(F.lit(target).alias("target"), F.lit(schema).alias("schema_name"), "*")
                                    for target, schema, table in found])


def build_customer_activations(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Each customer with the latest activation and its device unpacked; written as a table."""
    out = output_dir(spark, "customer_activations", location)
    customers = staged(spark, raw_dir, "customers")
    activations = staged(spark, raw_dir, "activations")
    return write_table(entities.customer_activations(customers, activations),
                       "customer_activations", out)


def build_incidents_enriched(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Every incident delivery with customer details and resolution minutes; written as a table.

    ``customers_enriched`` is built and stored first, so the incident join
    reads a stored one-row-per-customer table.
    """
    out = output_dir(spark, "incidents_enriched", location)
    enriched = build_customers_enriched(spark, raw_dir, out)
    incidents = staged(spark, raw_dir, "incidents")
    return write_table(entities.incidents_enriched(incidents, enriched), "incidents_enriched", out)


def build_shop_orders(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Web-shop orders with items, revenue, supply cost, money paid and order number; written as a table."""
    raw = {name: read_raw(spark, raw_dir, f"shop_{name}") for name in ("order_items", "products", "supplies", "payments")}
    return write_table(marts.shop_orders(staged(spark, raw_dir, "shop_orders"), *raw.values()), "shop_orders",
                       output_dir(spark, "shop_orders", location))


def build_models(s: dict[str, DataFrame], location: str, names: Sequence[str] = MODEL_TABLES,
                 run_log: str | None = None) -> dict[str, DataFrame]:
    """Build and store the entity models and the customer mart, or those in ``names``, from staged tables ``s``.

    With ``run_log``, each model's row count is appended to that folder as it
    is written, for the row-count history.

    Models that do not depend on each other are written at the same time:
    first the enriched customers, settlement and activations, then the two
    models read from the stored enriched customers.
    """
    first = write_tables([
        (entities.customers_enriched(s["customers"], s["contracts"]), "customers_enriched"),
        (entities.invoice_settlement(s["invoices"], s["payments"]), "invoice_settlement"),
        (entities.customer_activations(s["customers"], s["activations"]), "customer_activations"),
    ], location, run_log=run_log)
    enriched = first["customers_enriched"]
    second = write_tables([(df, name) for df, name in (
        (entities.incidents_enriched(s["incidents"], enriched), "incidents_enriched"),
        (entities.customer_360(enriched), "customer_360"),
    ) if name in names], location, run_log=run_log)
    return {**first, **second}


def _check_run(spark: SparkSession, tables: dict[str, DataFrame], location: str, models: dict[str, DataFrame],
               warn_error: bool = False, scans: bool = True) -> DataFrame:
    """Run the declared checks, store the rows that fail each, return the summary.

    ``models`` are stored. Without ``scans``, ``tables`` take more than a scan to read again.
    """
    checks, frames = declared_checks(), model_frames(tables, models)
    found = violations(checks, frames, [name for name in frames if scans or name not in STAGED_MODELS.values()])
    counts = store_failures(found, {i: c.failures_name for i, c in enumerate(checks)}, location)
    return summarize(spark, checks, {i: counts.get(c.failures_name, 0) for i, c in enumerate(checks)}, warn_error)


def run_quality_suite(spark: SparkSession, raw_dir: str, location: str | None = None,
                      warn_error: bool = False) -> DataFrame:
    """The declared check run: one summary row per check, failing rows stored as tables."""
    return _suite(spark, all_staged(spark, raw_dir), output_dir(spark, "quality_suite", location), warn_error)


def _suite(spark: SparkSession, tables: dict[str, DataFrame], out: str, warn_error: bool = False) -> DataFrame:
    """Build the checked models of staged tables and run the declared checks on both."""
    return _check_run(spark, tables, out, build_models(tables, f"{out}/models", CHECKED_TABLES), warn_error)


def quality_failures(spark: SparkSession, location: str) -> DataFrame:
    """The offending rows that the last check run under ``location`` stored, one table per failing check.

    ``row_id`` is the failing row's value in the model's first column. Checks of
    values have none, and ``n_records`` counts the rows that hold the value.
    """
    failing = catalog.listed(spark, location, FAILURES)
    tables = [read_failures(spark, location, c.failures_name).select(
        F.lit(c.model).alias("model"), F.lit(c.kind).alias("check"), F.lit(c.column).alias("column"), "row_id", "value", "n_records")
        for c in declared_checks() if c.failures_name in failing]
    none = spark.createDataFrame([], "model string, check string, column string, row_id string, value string, n_records bigint")
    return reduce(DataFrame.union, tables, none)


def run_quality_suite_failures(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Run the declared checks, then read back the rows they stored."""
    out = output_dir(spark, "quality_suite", location)
    run_quality_suite(spark, raw_dir, out)
    return quality_failures(spark, out)


def log_quality_run(summary: DataFrame, run_at: dt.datetime, location: str) -> DataFrame:
    """Keep a run's summary in the log of runs; storing the run again replaces its rows."""
    return replace_part(summary.select(moment(run_at).alias("run_at"), "*"), table_path(location, "quality_log"), run_at.isoformat())


def quality_history(spark: SparkSession, raw_dir: str, moments: Sequence[dt.datetime], location: str | None = None) -> DataFrame:
    """Run the declared checks as of several moments, each on the rows dated before it or undated, and keep all in one log.

    The tables are staged and stored once, so dates, amounts and JSON aren't parsed again for every run.
    """
    out = output_dir(spark, "quality_history", location)
    tables = write_tables([(table, name) for name, table in all_staged(spark, raw_dir).items()], f"{out}/staged")
    for at in moments:
        then = {name: table.where(F.col(DATED[name]).isNull() | (F.col(DATED[name]) < moment(at))) for name, table in tables.items()}
        log = log_quality_run(_suite(spark, then, f"{out}/{unique_name('suite')}"), at, out)
    return quality_changes(log)


def quality_changes(log: DataFrame) -> DataFrame:
    """The log of check runs with each check's status in the run before and the change in failures."""
    runs = Window.partitionBy("model", "check", "column").orderBy("run_at")
    return log.select("*", F.lag("status").over(runs).alias("previous_status"),
                      (F.col("failures") - F.lag("failures").over(runs)).alias("failures_change"))


def gated_build(spark: SparkSession, raw_dir: str, location: str | None = None,
                warn_error: bool = False, target: str = "prod") -> DataFrame:
    """Build behind a quality gate: publish the model tables only when no check is ``error``.

    Each run builds and checks its models in a new folder under ``location``. A
    passing run publishes all five for ``target`` in one step, without copying their
    data, so no reader and no crash sees tables of two builds. A blocked run leaves
    the published tables exactly as they were.
    """
    return _publish_sound(spark, all_staged(spark, raw_dir), output_dir(spark, "gated_build", location), warn_error, target)


def _publish_sound(spark: SparkSession, tables: dict[str, DataFrame], out: str, warn_error: bool = False, target: str = "prod",
                   scans: bool = True) -> DataFrame:
    """Build and check the models of staged tables, and publish them if no check is ``error``; returns the summary."""
    staging_dir = f"{out}/{unique_name('build')}"
    summary = _check_run(spark, tables, staging_dir, build_models(tables, staging_dir), warn_error, scans)
    if summary.where(F.col("status") == "error").isEmpty():
        catalog.switch(spark, out, target, {
            name: (generate_schema_name("main", target, "marts" if name == "customer_360" else None),
                   catalog.built(spark, table_path(staging_dir, name))) for name in MODEL_TABLES})
    return summary


def gated_rebuild(spark: SparkSession, passing_dir: str, blocked_dir: str, location: str | None = None) -> DataFrame:
    """Build behind the gate from two states of the raw tables, and report what the second, blocked build changed.

    One row per published table: its rows, the rows that only the table before or
    after the second build has (repeats included), and the checks that blocked it.
    """
    out = output_dir(spark, "gated_rebuild", location)
    gated_build(spark, passing_dir, out)
    before = {name: catalog.find(spark, out, "prod", name)[1] for name in catalog.listed(spark, out, "prod")}
    blocking = gated_build(spark, blocked_dir, out).where("status = 'error'").count()
    return reduce(DataFrame.union, [
        changed_rows(table, catalog.find(spark, out, "prod", name)[1]).select(
            F.lit(name).alias("table_name"), F.col("rows_b").alias("published_rows"), "changed_rows",
            F.lit(blocking).cast("bigint").alias("blocking_checks"))
        for name, table in before.items()])


def quarantined_build(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Publish the model tables from the sound rows of dirty tables, and set the others aside.

    Repeated payments and superseded incident deliveries go first. A row that fails an
    error-level check by itself is stored in full under ``quarantine``. The rest must
    pass the whole check suite. Returns the rows set aside: ``model``, ``row_id`` and
    the columns that fail, joined by commas.
    """
    out, tables = output_dir(spark, "quarantined_build", location), all_staged(spark, raw_dir)
    tables["payments"] = distinct_rows(tables["payments"], "payment_id")
    tables["incidents"] = marts.current_incidents(tables["incidents"])
    faults = {name: faulty_columns(blocking_checks(name)) for name in STAGED_MODELS}
    aside = write_tables([(tables[name].withColumn("failed_columns", columns).where(F.size("failed_columns") > 0), name)
                          for name, columns in faults.items()], f"{out}/quarantine")
    summary = _publish_sound(spark, {name: tables[name].where(F.size(columns) == 0) for name, columns in faults.items()}, out, scans=False)
    if not summary.where("status = 'error'").isEmpty():
        raise RuntimeError("rows fail that only compare badly with others: " + str(summary.where("status = 'error'").collect()))
    return reduce(DataFrame.union, [
        aside[name].select(F.lit(model).alias("model"), F.col(tables[name].columns[0]).alias("row_id"), F.array_join("failed_columns", ",").alias("failed_columns"))
        for name, model in STAGED_MODELS.items()])

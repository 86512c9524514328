"""Jobs on the change feeds of customers and contracts: past states, versions and flows."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import moment
from tidemark.jobs.common import output_dir
from tidemark.operators.history import states_at, validity_ranges
from tidemark.operators.joins import match_rows
from tidemark.operators.relations import compare_relations
from tidemark.plans import churn, entities
from tidemark.plans.staging import stage_contracts, stage_customers
from tidemark.sources.readers import read_raw
from tidemark.sources.sinks import incremental_upsert, merge_rows, replace_rows, stored_rows, table_path, write_table

QUARTER_ENDS = tuple(dt.datetime(2024 + month // 12, month % 12 + 1, 1) for month in (3, 6, 9, 12))
MONTH_STARTS = tuple(dt.datetime(2024 + month // 12, month % 12 + 1, 1) for month in range(13))


def update_snapshot(delivery: DataFrame, name: str, location: str, key: str, changed_at: str) -> DataFrame:
    """Bring the stored versions of records up to date with a delivery of their change feed.

    All changes are kept beside the versions. Those of the records in the delivery
    are put in order anew and replace their versions, so a change that arrives late
    corrects what is stored, and a delivery that is repeated changes nothing.
    """
    changes = table_path(location, f"{name}_changes")
    merge_rows(delivery, changes, key, lambda stored, new: stored.unionByName(new).dropDuplicates([key, changed_at]))
    touched = stored_rows(delivery.select(key), changes, key)
    return replace_rows(validity_ranges(touched, key, changed_at), table_path(location, name), key)


def snapshot_customers(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Every version of every customer record with its validity period, kept as a table."""
    out = output_dir(spark, "snapshot_customers", location)
    feed = read_raw(spark, raw_dir, "crm_customer_changes").withColumnRenamed("custID", "customer_id")
    return update_snapshot(feed, "customer_versions", out, "customer_id", "changed_at")


def merge_customer_360(customers: DataFrame, contracts: DataFrame, location: str) -> DataFrame:
    """Bring the stored customer mart up to date with changes of customers and contracts.

    Only customers that changed, or that hold or held a changed contract, are built anew.
    """
    path = {name: table_path(location, name) for name in ("customers", "contracts", "customer_360")}
    held_before = stored_rows(contracts.select("contract_id"), path["contracts"], "contract_id")
    touched = customers.select(F.col("custID").alias("customer_id")).union(contracts.select("cust_id"))
    if held_before is not None:
        touched = touched.union(held_before.select("cust_id"))
    touched = touched.where("customer_id is not null").distinct().persist()
    incremental_upsert(customers, "customers", location, "custID", "changed_at")
    current = incremental_upsert(contracts, "contracts", location, "contract_id", "changed_at")
    mart = entities.customer_360(entities.customers_enriched(
        stage_customers(stored_rows(touched, path["customers"], "custID")),
        stage_contracts(match_rows(current, touched, {"cust_id": "customer_id"}))))
    merged = replace_rows(mart, path["customer_360"], "customer_id")
    touched.unpersist()
    return merged


def customer_360_history(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """The customer mart as it stood at each quarter end of 2024, written as one table.

    It is built from all changes at once, and again by merging each quarter's
    changes into stored tables. The job fails if the two ever differ.
    """
    out = output_dir(spark, "customer_360_history", location)
    customers, contracts = (read_raw(spark, raw_dir, name) for name in ("crm_customer_changes", "crm_contract_changes"))
    full = entities.customer_360(entities.customers_enriched(
        stage_customers(states_at(customers, "custID", "changed_at", QUARTER_ENDS), "as_of"),
        stage_contracts(states_at(contracts, "contract_id", "changed_at", QUARTER_ENDS), "as_of"), per=["as_of"]))
    history = write_table(full.select(F.col("as_of").cast("date").alias("as_of_date"), *[c for c in full.columns if c != "as_of"]),
                          "customer_360_history", out)
    merged, since = [], dt.datetime.min
    for at in QUARTER_ENDS:
        new = [feed.where(F.col("changed_at").between(moment(since), moment(at - dt.timedelta(microseconds=1))))
               for feed in (customers, contracts)]
        merged.append(merge_customer_360(*new, f"{out}/merged").select(F.lit(at.date()).alias("as_of_date"), "*"))
        since = at
    differing = compare_relations(history, reduce(DataFrame.unionByName, merged), summarize=False).where("not in_a or not in_b")
    if not differing.isEmpty():
        raise RuntimeError(f"merged changes give another customer mart than a full build: {differing.first()}")
    return history


def monthly_status_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers that moved from each account status to each other one, in every month of 2024.

    The status at all month starts comes from one pass over the change feed.
    """
    feed = read_raw(spark, raw_dir, "crm_customer_changes").select("custID", "status", "changed_at")
    states = states_at(feed, "custID", "changed_at", MONTH_STARTS, inclusive=True)
    months = Window.partitionBy("custID").orderBy("as_of")
    moves = states.select(F.add_months("as_of", -1).alias("month"), F.lag("as_of").over(months).isNull().alias("is_new"),
                          F.lag("status").over(months).alias("from_status"), F.col("status").alias("to_status"))
    return (moves.where(F.col("month") >= F.lit(MONTH_STARTS[0].date())).groupBy("month", "is_new", "from_status", "to_status")
            .agg(F.count("*").alias("customers")))


def churn_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chance of each customer to leave in the last quarter of 2024, learned from the two quarters before."""
    return churn.churn_scores(*[read_raw(spark, raw_dir, name) for name in ("crm_customer_changes", "crm_contract_changes", "network_incidents")],
                              QUARTER_ENDS[:3])

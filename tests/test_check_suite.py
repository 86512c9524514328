"""The fused check run agrees with running every declared check on its own."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidemark.jobs import builds
from tidemark.jobs.common import all_staged
from tidemark.operators.checks import Check, failing_rows, run_checks, summarize, violations
from tidemark.plans.quality import declared_checks, model_frames
from tidemark.sources.schemas import RAW_SCHEMAS


@pytest.mark.parametrize("subset", ["sf0.001", "odd"])
def test_fused_counts_equal_single_checks(spark, data_dir, subset, tmp_path):
    raw_dir = os.path.join(data_dir, subset)
    if not os.path.isdir(raw_dir):
        pytest.skip(f"{raw_dir} is missing")
    models = builds.build_models(all_staged(spark, raw_dir), str(tmp_path))
    frames = model_frames(all_staged(spark, raw_dir), models)
    checks = declared_checks()
    assert len(checks) == 40
    summary = {(r["model"], r["check"], r["column"]): r for r in run_checks(checks, frames).collect()}
    assert len(summary) == 40
    for c in checks:
        row = summary[(c.model, c.kind, c.column)]
        assert row["failures"] == failing_rows(c, frames).count(), c
        assert row["status"] == ("pass" if row["failures"] == 0 else c.severity)


def test_warn_error_promotes_warnings(spark):
    df = spark.createDataFrame([("a", None), ("a", "x")], "k string, v string")
    checks = [Check("t", "unique", "k", "warn"), Check("t", "not_null", "v", "warn"),
              Check("t", "accepted_values", "v", params={"values": ("y",)})]
    plain = {r["check"]: r["status"] for r in run_checks(checks, {"t": df}).collect()}
    strict = {r["check"]: r["status"] for r in run_checks(checks, {"t": df}, warn_error=True).collect()}
    assert plain == {"unique": "warn", "not_null": "warn", "accepted_values": "error"}
    assert strict == {"unique": "error", "not_null": "error", "accepted_values": "error"}


def test_repeats_in_stored_tables_are_found_by_their_own_columns(spark, tmp_path):
    rows = [("a", "x", 1), ("a", "x", 1), ("a", None, 2), ("b", None, 2), ("b", None, None), (None, "x", None), (None, "x", 3), ("", None, 3), ("", "", 3)]
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, "id string, cust string, n int").write.parquet(path)
    models = {"t": spark.read.schema("id string, cust string, n int").parquet(path)}
    checks = [Check("t", "not_null", "cust"), Check("t", "unique", "id"), Check("t", "unique_combination_of_columns", "id,cust"),
              Check("t", "unique_combination_of_columns", "cust"), Check("t", "unique", "n")]
    found = violations(checks, models, stored=["t"])
    want = [(1, None, "", 2), (1, None, "a", 3), (1, None, "b", 2), (2, None, ",x", 2), (2, None, "a,x", 2), (2, None, "b,", 2), (3, None, "x", 4),
            (4, None, "1", 2), (4, None, "2", 2), (4, None, "3", 3)]
    assert sorted(map(tuple, found.where("check > 0").collect())) == want
    assert sorted(found.collect(), key=str) == sorted(violations(checks, models).collect(), key=str)
    # each scan reads what its check groups, and nothing else of the table
    plan = violations(checks[1:3], models, stored=["t"])._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string>" in plan and "ReadSchema: struct<id:string,cust:string>" in plan and "Generate" not in plan


def test_a_row_that_fails_twice_is_stored_twice(spark):
    t = spark.createDataFrame([(None, 1)] * 3 + [("a", 1)], "id string, n int")
    found = violations([Check("t", "not_null", "id"), Check("t", "unique", "n")], {"t": t}).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(0, None, None, 1)] * 3 + [(1, None, "1", 4)], key=str)


def test_failing_rows_are_not_grouped_without_checks_of_values(spark):
    t = spark.createDataFrame([(None, 0)] * 2 + [("a", 1)], "id string, n int")
    found = violations([Check("t", "not_null", "id"), Check("t", "positive", "n")], {"t": t})
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(0, None, None, 1)] * 2 + [(1, None, "0", 1)] * 2, key=str)
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_run_log_replaces_a_run_and_keeps_the_others(spark, tmp_path):
    checks = [Check("t", "not_null", "a"), Check("t", "unique", "a")]
    for day, failures in ((1, {0: 4}), (2, {0: 1, 1: 2}), (1, {0: 3}), (2, {0: 1, 1: 2})):
        log = builds.log_quality_run(summarize(spark, checks, failures), dt.datetime(2024, 1, day), str(tmp_path))
    got = sorted((r.run_at.day, r.check, r.failures, r.previous_status, r.failures_change) for r in builds.quality_changes(log).collect())
    assert got == [(1, "not_null", 3, None, None), (1, "unique", 0, None, None), (2, "not_null", 1, "error", -2), (2, "unique", 2, "pass", 2)]


def test_each_past_run_sees_rows_dated_before_it_or_undated(spark, tmp_path):
    """Made-up customers of whom one comes a second time in March."""
    customers = [("A", dt.date(2024, 1, 1)), ("B", None), ("A", dt.date(2024, 3, 1))]
    for table in ("crm_customers", "crm_contracts", "billing_invoices", "billing_payments", "network_service_activations",
                  "network_incidents", "catalog_products"):
        schema = RAW_SCHEMAS[table]
        rows = [tuple({"custID": c, "created_at": day, "phone": "1"}.get(name) for name in schema.names)
                for c, day in customers] if table == "crm_customers" else []
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/raw/{table}.parquet")
    moments = [dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)]
    log = builds.quality_history(spark, f"{tmp_path}/raw", moments, f"{tmp_path}/out")
    found = {(r.run_at, r.check, r.column): (r.failures, r.failures_change) for r in log.where("model = 'stg__crm_customers'").collect()}
    assert [found[at, "not_null", "email"] for at in moments] == [(1, None), (2, 1), (3, 1)]
    assert [found[at, "unique", "customer_id"] for at in moments] == [(0, None), (0, 0), (1, 1)]
    assert log.count() == 3 * len(declared_checks())

"""Operators and scalar rules on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from tidemark.functions.scalars import (
    cents_to_units,
    is_card_payment,
    is_present,
    is_successful_order,
    is_value_in,
    json_text,
    minutes_between,
    parse_date,
    parse_yyyymmdd,
    register_sql_functions,
    safe_decimal,
    strict_cast,
    to_local_time,
    unpack_json,
)
from tidemark.jobs import analyses
from tidemark.operators import aggregates, checks, filters, relations
from tidemark.operators.dedup import first_per_key, flag_duplicates, latest_per_key
from tidemark.operators.joins import join_valid_version, match_rows
from tidemark.operators.timeline import covered_time
from tidemark.plans import marts, monitoring, staging
from tidemark.sources import sinks
from tidemark.sources.readers import load_seed

FAILS = (PySparkException, Py4JJavaError)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_safe_decimal_plain_numbers_only(spark):
    df = spark.createDataFrame(
        [(" 12.345 ",), ("-3",), ("€5",), ("1,50",), ("n/a",), ("",), (None,), ("12345678901",), (".5",)],
        "v string")
    got = [r[0] for r in df.select(safe_decimal("v")).collect()]
    assert [None if g is None else float(g) for g in got] == [
        12.35, -3.0, None, None, None, None, None, None, 0.5]


def test_strict_date_fails_whole_job(spark):
    df = spark.createDataFrame([("20240131",), ("20240230",)], "d string")
    with pytest.raises(FAILS):
        df.select(parse_date("d")).collect()


def test_lenient_date_gives_null(spark):
    df = spark.createDataFrame([("20240131",), ("20240230",), ("2024011",), (" 20240101",), (None,)],
                               "d string")
    got = [r[0] for r in df.select(parse_date("d", strict=False)).collect()]
    assert got == [dt.date(2024, 1, 31), None, None, None, None]


def test_json_unpacking_and_booleans(spark):
    rows = [('{"paperless": true, "language": "nl"}',), ('{"paperless": "FALSE"}',), ("{}",),
            ("not json",), (None,), ('{"paperless": null}',)]
    df = spark.createDataFrame(rows, "p string")
    out = unpack_json(df, "p", {"lang": ("language", "string"), "paper": ("paperless", "boolean")})
    got = [(r["lang"], r["paper"]) for r in out.collect()]
    assert got == [("nl", True), (None, False), (None, None), (None, None), (None, None), (None, None)]


def test_json_boolean_junk_fails(spark):
    df = spark.createDataFrame([('{"paperless": "yes"}',)], "p string")
    with pytest.raises(FAILS):
        unpack_json(df, "p", {"paper": ("paperless", "boolean")}).collect()


def test_minutes_count_boundaries(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-01 10:00:59"), ts("2024-01-01 10:01:01")),
         (ts("2024-01-01 10:01:01"), ts("2024-01-01 10:00:59")),
         (ts("2024-01-01 10:00:00"), None)],
        "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [1, -1, None]


def test_local_time_across_daylight_saving(spark):
    df = spark.createDataFrame([(ts("2024-03-31 01:30:00"),), (ts("2024-01-15 12:00:00"),), (None,)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(to_local_time("t")).collect()]
    assert got == [ts("2024-03-31 03:30:00"), ts("2024-01-15 13:00:00"), None]


def test_cents_exact(spark):
    df = spark.createDataFrame([(12345,), (-1,), (None,)], "c bigint")
    got = [r[0] for r in df.select(cents_to_units("c")).collect()]
    assert [None if g is None else str(g) for g in got] == ["123.45", "-0.01", None]


def test_value_in_never_null(spark):
    df = spark.createDataFrame([("north",), (" North",), (None,)], "r string")
    assert [r[0] for r in df.select(is_value_in("r", ["north"])).collect()] == [True, False, False]


def test_dedup_nulls_lose_and_ties_break_by_id(spark):
    df = spark.createDataFrame(
        [("k", None, "a"), ("k", dt.date(2024, 1, 2), "c"), ("k", dt.date(2024, 1, 2), "b"),
         ("k", dt.date(2024, 1, 1), "d"), ("j", None, "e")],
        "k string, d date, id string")
    first = {r["k"]: r["id"] for r in first_per_key(df, "k", "d", "id").collect()}
    latest = {r["k"]: r["id"] for r in latest_per_key(df, "k", "d", "id").collect()}
    assert first == {"k": "d", "j": "e"}
    assert latest == {"k": "b", "j": "e"}
    flagged = flag_duplicates(df, "k", "d", "id").where("k = 'k'").orderBy("rn").collect()
    assert [r["id"] for r in flagged] == ["d", "b", "c", "a"]
    assert [r["is_duplicate"] for r in flagged] == [False, True, True, True]


def test_match_rows_null_keys_match_nothing(spark):
    left = spark.createDataFrame([("a",), ("B",), (None,)], "k string")
    right = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    assert sorted(r[0] or "" for r in match_rows(left, right, "k", exists=False).collect()) == ["", "B"]
    assert [r[0] for r in match_rows(left, right, "k", exists=True).collect()] == ["a"]


def test_valid_version_latest_overlap_wins(spark):
    facts = spark.createDataFrame([("c1", "P", dt.date(2024, 6, 1)), ("c2", "P", dt.date(2020, 1, 1)),
                                   ("c3", None, dt.date(2024, 6, 1))],
                                  "id string, code string, at date")
    versions = spark.createDataFrame(
        [("P", dt.date(2023, 1, 1), None, "old"), ("P", dt.date(2024, 1, 1), dt.date(2024, 12, 31), "new")],
        "code string, valid_from date, valid_to date, name string")
    got = {r["id"]: r["name"] for r in join_valid_version(facts, versions, "code", "at", ["name"],
                                                          fact_key="id").collect()}
    assert got == {"c1": "new", "c2": None, "c3": None}


def test_valid_version_same_rows_broadcast_or_shuffled(spark):
    # A hot product code, overlapping versions, a NULL key and a fact before any version.
    facts = spark.createDataFrame(
        [(f"h{i}", "HOT", dt.date(2024, 1 + i % 12, 1)) for i in range(60)]
        + [("n1", None, dt.date(2024, 3, 1)), ("e1", "HOT", dt.date(2019, 1, 1))],
        "id string, code string, at date")
    versions = spark.createDataFrame(
        [("HOT", dt.date(2020, 1, 1), None, "base"), ("HOT", dt.date(2024, 6, 1), dt.date(2024, 8, 31), "promo"),
         ("HOT", dt.date(2024, 6, 1), dt.date(2024, 6, 30), "promo"), (None, dt.date(2020, 1, 1), None, "nokey")],
        "code string, valid_from date, valid_to date, name string")
    runs, threshold = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for most in (threshold, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
        runs.append(sorted(tuple(r) for r in join_valid_version(facts, versions, "code", "at", ["name"],
                                                                fact_key="id").collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert runs[0] == runs[1]
    got = dict((r[0], r[-1]) for r in runs[0])
    assert len(got) == 62
    assert got["n1"] is None and got["e1"] is None
    assert {got[f"h{i}"] for i in range(60) if 6 <= 1 + i % 12 <= 8} == {"promo"}
    assert {got[f"h{i}"] for i in range(60) if not 6 <= 1 + i % 12 <= 8} == {"base"}


def test_flagged_duplicates_of_a_missing_key(spark):
    rows = [(None, dt.date(2024, 1, 1 + i % 3) if i % 4 else None, i) for i in range(24)] + [("a", None, 99)]
    got = flag_duplicates(spark.createDataFrame(rows, "k string, d date, id int"), "k", "d", "id").collect()
    want = sorted((r for r in rows if r[0] is None), key=lambda r: (r[1] is None, r[1] or dt.date.min, r[2]))
    assert sorted((r.rn, r.id) for r in got if r.k is None) == [(n, r[2]) for n, r in enumerate(want, 1)]
    assert [(r.rn, r.is_duplicate) for r in got if r.k == "a"] == [(1, False)]


def test_malformed_json_and_padded_amounts_are_missing(spark):
    # the broken texts are made up for this test
    texts = ['{"make":"x"}', "{'make':'x'}", '{"make":"x"} trailing', '{"make":"x"', None, ' {"make":"x"}\n']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r.id: r.make for r in unpack_json(df, "t", {"make": ("make", "string")}).collect()}
    assert got == {0: "x", 1: None, 2: None, 3: None, 4: None, 5: "x"}
    fee = spark.createDataFrame([("\t12.50\n",)], "t string").select(safe_decimal("t")).first()[0]
    assert str(fee) == "12.50"


def test_pivot_discovers_sorted_values_and_bounds_them(spark):
    df = spark.createDataFrame([("a", "paid", 5), ("a", "open", None), ("b", "paid", 1), ("b", None, 7)],
                               "c string, s string, v bigint")
    out = aggregates.pivot(df, "c", "s", "sum(v)")
    assert out.columns == ["c", "open", "paid"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", None, 5), ("b", None, 1)]
    spark.conf.set("spark.sql.pivotMaxValues", "1")
    try:
        with pytest.raises(ValueError):
            aggregates.pivot(df, "c", "s", "sum(v)")
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")


def test_conditional_pivot_zero_not_null(spark):
    df = spark.createDataFrame([("a", "paid", 5), ("a", "refunded", None), ("b", "other", 1)],
                               "c string, s string, v bigint")
    got = {r["c"]: tuple(r)[1:] for r in
           aggregates.sum_by_values(df, "c", "v", "s", ["paid", "refunded"]).collect()}
    assert got["b"] == (0, 0)
    assert got["a"][0] == 5


def test_union_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, "y")], "id int, b string")
    out = relations.union_relations([("A", a), ("B", b)], source_col="src")
    assert out.columns == ["id", "a", "b", "src"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", None, "A"), (2, None, "y", "B")]


def test_compare_relations_null_equal(spark):
    a = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "id int, v string")
    b = spark.createDataFrame([(1, None), (3, "z")], "id int, v string")
    got = {(r["in_a"], r["in_b"]): r["n_records"] for r in relations.compare_relations(a, b).collect()}
    assert got == {(True, True): 1, (True, False): 1, (False, True): 1}


def test_date_spine_has_no_gaps(spark):
    df = spark.createDataFrame([(ts("2024-01-01 10:00:00"),), (ts("2024-01-04 00:00:00"),)], "t timestamp_ntz")
    got = [r[0] for r in relations.date_spine(df, "t").orderBy("date_day").collect()]
    assert got == [dt.date(2024, 1, d) for d in range(1, 5)]


def test_unknown_environment_rejected_before_reading(spark):
    df = spark.createDataFrame([(ts("2024-12-30 00:00:00"),)], "t timestamp_ntz")
    with pytest.raises(ValueError):
        filters.filter_recent(df, "t", "staging", as_of="2024-12-31 00:00:00")
    with pytest.raises(ValueError):
        filters.filter_recent_checked(lambda: pytest.fail("opened"), "t", "DEPLOY_ENV", environ={"DEPLOY_ENV": "qa"},
                                      allowed=("dev", "test", "prod", "ci"))
    with pytest.raises(ValueError):
        filters.filter_recent_checked(lambda: pytest.fail("opened"), "t", "DEPLOY_ENV", ci_days=0, environ={"DEPLOY_ENV": "ci"},
                                      allowed=("dev", "test", "prod", "ci"))
    kept = filters.filter_recent(df, "t", "prod", as_of="2024-12-31 00:00:00")
    assert kept.count() == 1


def test_random_sample_size_within_bounds(spark):
    df = spark.range(20000).toDF("id")
    n = filters.sample_rows(df, 10, method="random", seed=7).count()
    assert abs(n - 2000) <= 4 * math.sqrt(0.09 * 20000)
    again = filters.sample_rows(df, 10, method="random", seed=7).count()
    assert n == again


def test_percentiles_rank_within_tolerance(spark):
    rows = [("r", ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00") + dt.timedelta(minutes=m), f"i{m}")
            for m in range(1, 1001)]
    df = spark.createDataFrame(rows, "region string, reported_at timestamp_ntz, resolved_at timestamp_ntz, "
                                     "incident_id string")
    r = marts.resolution_time_percentiles(df).collect()[0]
    assert r["resolved"] == 1000
    assert abs(r["p50_minutes"] - 500) <= 10 and abs(r["p90_minutes"] - 900) <= 10


def test_distinct_estimates_within_five_percent(spark):
    rows = [(f"a{i}", ts("2024-05-03 00:00:00"), f"+47{i % 3000}", f'{{"imei": "{i % 2000}"}}')
            for i in range(6000)]
    df = spark.createDataFrame(rows, "activation_id string, activated_at timestamp_ntz, msisdn string, "
                                     "device_info string")
    r = marts.distinct_devices_per_month(df).collect()[0]
    assert r["activations"] == 6000
    assert abs(r["distinct_imei"] - 2000) <= 100 and abs(r["distinct_msisdn"] - 3000) <= 150


def test_volume_monitor_flags_planted_spike(spark):
    base = ts("2024-01-01 08:00:00")
    rows = []
    for day in range(30):
        n = 60 if day == 25 else 10 + (day % 3)
        rows += [(base + dt.timedelta(days=day, minutes=k),) for k in range(n)]
    df = spark.createDataFrame(rows, "reported_at timestamp_ntz")
    flagged = [r["bucket"] for r in monitoring.volume_anomalies(df, "reported_at").where("is_anomaly").collect()]
    assert flagged == [dt.date(2024, 1, 26)]


def test_freshness_monitor_flags_planted_gap(spark):
    base = ts("2024-01-01 00:00:00")
    rows = [(base + dt.timedelta(hours=h),) for h in range(0, 24 * 20)
            if not (24 * 15 <= h < 24 * 15 + 30)]
    df = spark.createDataFrame(rows, "reported_at timestamp_ntz")
    flagged = [r["bucket"] for r in monitoring.freshness_anomalies(df, "reported_at").where("is_anomaly").collect()]
    assert flagged == [dt.date(2024, 1, 17)]


def test_append_drops_late_rows_and_rerun_adds_nothing(spark, tmp_path):
    loc = str(tmp_path)
    first = spark.createDataFrame([("a", ts("2024-01-02 00:00:00"))], "id string, t timestamp_ntz")
    late = spark.createDataFrame([("b", ts("2024-01-01 00:00:00")), ("c", ts("2024-01-03 00:00:00"))],
                                 "id string, t timestamp_ntz")
    sinks.incremental_append(first, "tbl", loc, "t")
    sinks.incremental_append(late, "tbl", loc, "t")
    out = sinks.incremental_append(late, "tbl", loc, "t")
    assert sorted(r["id"] for r in out.collect()) == ["a", "c"]
    full = sinks.incremental_append(first.unionByName(late), "tbl", loc, "t", full_refresh=True)
    assert sorted(r["id"] for r in full.collect()) == ["a", "b", "c"]


def test_upsert_newer_resolution_wins_and_is_idempotent(spark, tmp_path):
    loc = str(tmp_path)
    schema = "id string, resolved timestamp_ntz, v string"
    b1 = spark.createDataFrame([("x", None, "open"), ("y", ts("2024-01-02 00:00:00"), "y1")], schema)
    b2 = spark.createDataFrame([("x", ts("2024-01-03 00:00:00"), "done"), ("y", None, "reopen")], schema)
    sinks.incremental_upsert(b1, "tbl", loc, "id", "resolved")
    sinks.incremental_upsert(b2, "tbl", loc, "id", "resolved")
    out = sinks.incremental_upsert(b2, "tbl", loc, "id", "resolved")
    assert {r["id"]: r["v"] for r in out.collect()} == {"x": "done", "y": "y1"}


def test_schema_naming_rule():
    assert sinks.generate_schema_name("main", "prod", "marts") == "main_marts"
    assert sinks.generate_schema_name("main", "dev", "marts") == "main"
    assert sinks.generate_schema_name("main", "prod", None) == "main"
    assert sinks.generate_schema_name("main", "prod", " seeds ", is_seed=True) == "seeds"


def test_staging_keeps_every_row(spark, data_dir):
    raw_dir = os.path.join(data_dir, "odd")
    if not os.path.isdir(raw_dir):
        pytest.skip("odd-rows data is missing")
    raw = spark.read.parquet(os.path.join(raw_dir, "network_incidents.parquet"))
    assert staging.stage_incidents(raw).count() == raw.count()
    assert analyses.current_incidents(spark, raw_dir).select("incident_id").distinct().count() == \
        raw.select("inc_id").distinct().count()


def test_stream_settlement_late_earlier_payment_wins(spark, tmp_path):
    from tidemark.plans.entities import invoice_settlement
    from tidemark.streaming.incremental import file_stream, streaming_invoice_settlement

    pay_schema = "payment_id string, invoice_ref string, paid_on date, amount decimal(10,2), method string"
    invoices = spark.createDataFrame(
        [("I1", "C1", dt.date(2024, 1, 1), dt.date(2024, 2, 1), 10, "open"),
         ("I2", "C2", dt.date(2024, 1, 1), dt.date(2024, 2, 1), 20, "open"),
         ("I3", None, None, None, None, None)],
        "invoice_id string, customer_id string, invoice_date date, due_date date, amount_eur int, status string"
    ).withColumn("amount_eur", F.col("amount_eur").cast("decimal(10,2)"))
    deliveries = [
        [("P1", "I1", dt.date(2024, 1, 20), 10, "card"), ("P9", "I2", None, 5, "cash")],
        [("P2", "I2", dt.date(2024, 1, 25), 20, "card")],
        [("P3", "I1", dt.date(2024, 1, 5), 10, "bank"), ("P4", "nope", dt.date(2024, 1, 1), 1, "x")],
    ]
    feed = str(tmp_path / "feed")
    for rows in deliveries:
        (spark.createDataFrame([(a, b, c, d, e) for a, b, c, d, e in rows],
                               "payment_id string, invoice_ref string, paid_on date, amount int, method string")
         .withColumn("amount", F.col("amount").cast("decimal(10,2)"))
         .coalesce(1).write.mode("append").parquet(feed))
    stream = file_stream(spark, feed, spark.createDataFrame([], pay_schema).schema, max_files_per_trigger=1)
    got = streaming_invoice_settlement(spark, invoices, stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    every = spark.read.parquet(feed)
    want = invoice_settlement(invoices, every)
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)
    assert {r["invoice_id"]: r["payment_id"] for r in got.collect()} == {"I1": "P3", "I2": "P2", "I3": None}
    # invoices that arrive or change later are settled at the start of the next run
    later = invoices.where("invoice_id != 'I2'").unionByName(spark.createDataFrame(
        [("nope", "C9", None, None, None, "new"), ("I2", "C2", None, None, None, "paid")], "invoice_id string, customer_id string, invoice_date date, "
        "due_date date, amount_eur decimal(10,2), status string"))
    got = streaming_invoice_settlement(spark, later, stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == \
        sorted(map(tuple, invoice_settlement(later, every).collect()), key=str)


def test_settlement_is_current_after_each_batch(spark, tmp_path, monkeypatch):
    from tidemark.plans.entities import invoice_settlement
    from tidemark.streaming import incremental

    schema = "payment_id string, invoice_ref string, paid_on date, amount decimal(10,2), method string"
    invoices = spark.range(30).selectExpr("concat('I', id) invoice_id", "'C' customer_id", "'open' status")
    feed, out, seen = str(tmp_path / "feed"), str(tmp_path / "out"), []
    for n in range(3):
        rows = [(f"P{n}-{i}", f"I{i}", dt.date(2024, 1, 9 - n), None, "card") for i in range(n * 5, n * 5 + 8)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
    merge = incremental.replace_rows

    def watched(*args, **kwargs):
        table = merge(*args, **kwargs)
        seen.append({r["invoice_id"]: r["payment_id"] for r in table.collect()})
        return table

    monkeypatch.setattr(incremental, "replace_rows", watched)
    stream = incremental.file_stream(spark, feed, spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
    incremental.streaming_invoice_settlement(spark, invoices, stream, out, str(tmp_path / "ckpt"))
    assert [sum(p is not None for p in table.values()) for table in seen] == [0, 8, 13, 18]
    assert all(len(table) == 30 for table in seen)
    want = invoice_settlement(invoices, spark.read.schema(schema).parquet(feed))
    assert seen[-1] == {r["invoice_id"]: r["payment_id"] for r in want.collect()}


def test_replacing_rows_of_a_key_with_several(spark, tmp_path):
    path, schema = f"{tmp_path}/t", "k string, v int"
    sinks.replace_rows(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], schema), path, "k", bucket_rows=1)
    out = sinks.replace_rows(spark.createDataFrame([("a", 5), (None, 6), (None, 7)], schema), path, "k", bucket_rows=1)
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("a", 5), ("b", 3), (None, 6), (None, 7)], key=str)


def test_write_records_row_count_in_run_log(spark, tmp_path):
    log = str(tmp_path / "runs")
    df = spark.range(25).toDF("id")
    sinks.write_table(df, "numbers", str(tmp_path), run_log=log)
    sinks.write_table(df.where("id < 10"), "numbers", str(tmp_path), run_log=log)
    runs = spark.read.parquet(log)
    hist = monitoring.row_count_history(runs, dt.datetime.now() + dt.timedelta(minutes=1), days_back=1)
    rows = sorted(hist.collect(), key=lambda r: r["run_at"])
    assert [r["row_count"] for r in rows] == [25, 10]
    assert rows[-1]["change"] == -15 and rows[-1]["is_latest"] and not rows[0]["is_latest"]


def test_merge_and_append_need_no_success_marker(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for key in "ab":
            row = spark.createDataFrame([(key, ts(f"2024-01-0{'ab'.index(key) + 1} 00:00:00"))], "id string, t timestamp_ntz")
            merged = sinks.incremental_upsert(row, "merged", str(tmp_path), "id", "t")
            added = sinks.incremental_append(row, "added", str(tmp_path), "t")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert merged.count() == added.count() == 2


def test_json_with_more_text_is_missing(spark):
    texts = ['{"make":"x"} {}', '{"make":"x"} junk}', '{"make":"x"}}', '{"make":"x"},{"make":"y"}', '{"make":"x"}] [{}', '{"make":"x"} ]',
             '{"make":"x"', "[]", "null", "", None, "{}", '{"make":null}']
    whole = ['{"make":"x"}', ' {"make":"x", "a":[{"b":1} ] } \n', '{"a":"} ]","make":"x"}', '{"a":{"make":"z"},"make":"x"}']
    df = spark.createDataFrame([(t,) for t in texts + whole], "j string")
    assert [r.m for r in unpack_json(df, "j", {"m": ("make", "string")}).collect()] == [None] * len(texts) + ["x"] * len(whole)


def test_single_json_values_and_casts(spark):
    row = spark.createDataFrame([('{"a":{"b":7},"c":null}', "12", None)], "j string, n string, e string").select(
        json_text("j", "a.b").alias("b"), json_text("j", "c").alias("c"), json_text("j", "d").alias("d"), strict_cast("n", "int").alias("n"),
        is_present("n").alias("here"), is_present("e").alias("gone")).first()
    assert tuple(row) == ("7", None, None, 12, True, False)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        spark.createDataFrame([("x1",)], "n string").select(strict_cast("n", "int")).collect()


def test_sql_functions_agree_with_the_columns(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([("20240229", 12345, "paid", "credit_card"), (None, None, None, None)], "d string, c bigint, s string, m string")
    sql = df.selectExpr("parse_yyyymmdd(d)", "cents_to_units(c)", "is_successful_order(s)", "is_card_payment(m)").collect()
    own = df.select(parse_yyyymmdd("d"), cents_to_units("c"), is_successful_order("s"), is_card_payment("m")).collect()
    assert list(map(tuple, sql)) == list(map(tuple, own))
    assert tuple(own[0]) == (dt.date(2024, 2, 29), decimal.Decimal("123.45"), True, True)


def test_projections(spark):
    df = spark.createDataFrame([("1", " A ", 5)], "id string, name string, junk int")
    out = filters.standardize(df, {"key": F.col("id").cast("int"), "label": "name"})
    assert out.columns == ["key", "label"] and tuple(out.first()) == (1, " A ")
    assert filters.select_except(df, ["junk", "absent"]).columns == ["id", "name"]


def test_own_check_runs_like_a_built_in(spark):
    def too_long(df, col, most):
        return df.where(F.length(col) > most)

    df = spark.createDataFrame([("ab",), ("abcd",), (None,)], "v string")
    assert [r.v for r in checks.custom_check(too_long, df, "v", most=3).collect()] == ["abcd"]
    found = checks.run_checks([checks.Check("t", "custom", "v", "warn", {"fn": too_long, "kwargs": {"most": 1}})], {"t": df}).first()
    assert (found.failures, found.status) == (2, "warn")


def test_series_up_and_down(spark):
    def series(*args):
        return [r[0] for r in relations.generate_series(spark, *args).collect()]

    assert series(1, 5, 2) == [1, 3, 5] and series(5, 1, -1) == [5, 4, 3, 2, 1] and series(1, 6, 2) == [1, 3, 5] and series(3, 1) == []
    a, b = dt.date(2024, 2, 28), dt.date(2024, 3, 1)
    assert series(a, b) == [a, dt.date(2024, 2, 29), b] and series(b, a, -2) == [b, a] and series(b, b) == [b]


def test_pivot_takes_any_aggregate(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "x", 3), ("a", "y", 5), ("b", None, 7)], "k string, s string, v int")
    out = aggregates.pivot(df, "k", "s", F.sum("v") / F.count("v"), ["x", "y", "z"])
    assert out.columns == ["k", "x", "y", "z"]
    assert sorted(map(tuple, out.collect())) == [("a", 2.0, 5.0, None), ("b", None, None, None)]


def test_seed_keeps_text_and_types(spark, tmp_path):
    (tmp_path / "s.csv").write_text('code,name,n,since\n007," padded ",3,2024-02-29\n008,,,\n')
    schema = spark.createDataFrame([], "code string, name string, n int, since date").schema
    rows = load_seed(spark, str(tmp_path / "s.csv"), schema).orderBy("code").collect()
    assert list(map(tuple, rows)) == [("007", " padded ", 3, dt.date(2024, 2, 29)), ("008", None, None, None)]
    wide = load_seed(spark, str(tmp_path / "s.csv"), schema, {"n": T.StringType()})
    assert wide.schema["n"].dataType == T.StringType() and [r.n for r in wide.orderBy("code").collect()] == ["3", None]


def test_dates_stay_put_in_another_time_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("a", ts("2024-03-10 02:30:00"), ts("2024-03-31 23:59:00")), ("a", ts("2024-03-31 23:00:00"), ts("2024-04-01 00:30:00"))]
        df = spark.createDataFrame(rows, "k string, a timestamp_ntz, b timestamp_ntz")
        assert covered_time(df, "k", "a", "b").first().longest == (ts("2024-04-01 00:30:00") - ts("2024-03-10 02:30:00")) // dt.timedelta(microseconds=1)
        sinks.incremental_append(df, "t", str(tmp_path), "a")
        assert sinks.incremental_append(df, "t", str(tmp_path), "a").count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_changed_rows_shuffle_only_tables_that_differ(spark, capsys):
    schema = "a string, b string, c struct<x: int, y: int>"
    rows = [("p", None, (1, None)), (None, "p", None), ("q", "r", (None, 1)), ("q", "r", (None, 1))]
    table = lambda rows: spark.createDataFrame(rows, schema)
    same = relations.changed_rows(table(rows), table(rows[::-1]).select("c", "b", "a"))
    assert [tuple(r) for r in same.collect()] == [(4, 4, 0)]
    same.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    for changed, want in ((rows[:3], (4, 3, 1)), ([(None, "p", (1, None)), *rows[1:]], (4, 4, 2)),
                          ([("p", None, (None, 1)), *rows[1:]], (4, 4, 2)), ([], (4, 0, 4))):
        assert [tuple(r) for r in relations.changed_rows(table(rows), table(changed)).collect()] == [want]
    assert [tuple(r) for r in relations.changed_rows(table([]), table([])).collect()] == [(0, 0, 0)]

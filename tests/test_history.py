"""Change feeds made up for the test, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tidemark.jobs import history
from tidemark.operators.history import states_at, validity_ranges
from tidemark.plans import churn
from tidemark.sources.sinks import replace_rows, stored_rows

SCHEMA = "k string, v string, w int, at timestamp_ntz"


def feed(seed: int = 1) -> list[tuple]:
    """Few values, so that neighbours often agree; record ``hot`` has a third of all rows over two years."""
    rng = random.Random(seed)
    rows = {}
    for i in range(400):
        key = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", "d", "quiet"] if i < 380 else ["late"])
        at = dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randrange(700), hours=rng.randrange(24))
        rows[key, at] = (key, rng.choice([None, "x", "y"]), rng.choice([None, 1]), at)
    rows = list(rows.values())
    return rows + rng.choices(rows, k=60)


def versions_of(rows: list[tuple]) -> list[tuple]:
    found = []
    for key in {r[0] for r in rows}:
        own: list[list] = []
        for _, v, w, at in sorted({r for r in rows if r[0] == key}, key=lambda r: r[3]):
            if not own or own[-1][1:3] != [v, w]:
                if own:
                    own[-1][4:] = [at, False]
                own.append([key, v, w, at, None, True])
        found += map(tuple, own)
    return sorted(found, key=str)


def test_versions_leave_no_gap(spark):
    rows = feed()
    got = validity_ranges(spark.createDataFrame(rows, SCHEMA).repartition(3), "k", "at").collect()
    assert sorted(map(tuple, got), key=str) == versions_of(rows)
    assert validity_ranges(spark.createDataFrame([], SCHEMA), "k", "at").count() == 0


def test_deliveries_in_any_order_give_the_same_versions(spark, tmp_path):
    rows, rng = feed(7), random.Random(2)
    for run in range(2):
        rng.shuffle(rows)
        cuts = [0, *sorted(rng.sample(range(len(rows)), 2)), len(rows)]
        for a, b in zip(cuts, cuts[1:]):
            table = history.update_snapshot(spark.createDataFrame(rows[a:b], SCHEMA), "t", str(tmp_path / str(run)), "k", "at")
        assert sorted(map(tuple, table.collect()), key=str) == versions_of(rows)
    again = history.update_snapshot(spark.createDataFrame(rows[:50], SCHEMA), "t", str(tmp_path / "1"), "k", "at")
    assert sorted(map(tuple, again.collect()), key=str) == versions_of(rows)


def test_states_at_several_moments(spark):
    rows = feed(3)
    moments = [dt.datetime(2022, 1, 1), rows[0][3], dt.datetime(2023, 6, 1), dt.datetime(2024, 6, 1), dt.datetime(2030, 1, 1)]
    moments.sort()
    for inclusive in (False, True):
        got = states_at(spark.createDataFrame(rows, SCHEMA), "k", "at", moments, inclusive).collect()
        want = []
        for m in moments:
            for key in {r[0] for r in rows}:
                seen = [r for r in rows if r[0] == key and (r[3] < m or inclusive and r[3] == m)]
                if seen:
                    want.append((*max(seen, key=lambda r: r[3]), m))
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_mart_follows_a_contract_to_its_new_holder(spark, tmp_path):
    customers = "custID string, full_name string, email string, phone string, status string, created_at date, address string, preferences string, changed_at timestamp_ntz"
    contracts = "contract_id string, cust_id string, product_code string, start_date date, end_date date, monthly_fee string, status string, changed_at timestamp_ntz"

    def merge(day, people, deals):
        at = dt.datetime(2024, 1, day)
        people = [(c, name, None, None, None, None, None, None, at) for c, name in people]
        deals = [(k, c, None, dt.date(2024, 1, 1), None, "1", status, at) for k, c, status in deals]
        mart = history.merge_customer_360(spark.createDataFrame(people, customers), spark.createDataFrame(deals, contracts), str(tmp_path))
        return {r.customer_id: (r.full_name, r.contract_id) for r in mart.collect()}

    assert merge(1, [("A", "a"), ("B", "b")], [("K", "A", "active"), ("L", "C", "active")]) == {"A": ("a", "K"), "B": ("b", None)}
    assert merge(2, [], [("K", "B", "active")]) == {"A": ("a", None), "B": ("b", "K")}
    assert merge(3, [("C", "c"), ("A", "a2")], []) == {"A": ("a2", None), "B": ("b", "K"), "C": ("c", "L")}
    assert merge(4, [], [("K", "B", "terminated"), ("M", None, "active")]) == {"A": ("a2", None), "B": ("b", None), "C": ("c", "L")}


def test_churn_scores_beat_a_single_score_and_stay_within_bounds(spark):
    """Made-up customers of which suspended ones leave far more often."""
    rng, day = random.Random(5), dt.datetime
    moments = [day(2024, 4, 1), day(2024, 7, 1), day(2024, 10, 1)]
    changes, outcome = [], {}
    for i in range(3000):
        status = rng.choice(["active", "active", "suspended", None])
        changes.append((f"C{i}", status, day(2024, 1, 1)))
        for month in (4, 7, 10):
            if rng.random() < (0.3 if status == "suspended" else 0.02):
                changes.append((f"C{i}", "terminated", day(2024, month, 9)))
                outcome[f"C{i}"] = month
                break
    customers = spark.createDataFrame(changes + changes[:50], "custID string, status string, changed_at timestamp_ntz")
    contracts = spark.createDataFrame([("K", "C1", "active", day(2024, 1, 1))], "contract_id string, cust_id string, status string, changed_at timestamp_ntz")
    incidents = spark.createDataFrame([("I", "C2", day(2024, 6, 1))], "inc_id string, customer_ref string, reported_at timestamp_ntz")
    before = customers.where("changed_at < '2024-10-01'")
    got = {r.customer_id: r.churn_score for r in churn.churn_scores(before, contracts, incidents, moments).collect()}
    assert set(got) == {f"C{i}" for i in range(3000) if outcome.get(f"C{i}") not in (4, 7)}
    left = {c: outcome.get(c) == 10 for c in got}
    share = sum(left.values()) / len(left)

    def loss(score):
        return -sum(math.log(score(c) if gone else 1 - score(c)) for c, gone in left.items()) / len(left)

    assert loss(got.get) < 0.9 * loss(lambda _: share)
    # what happens later changes no score
    assert {r.customer_id: r.churn_score for r in churn.churn_scores(customers, contracts, incidents, moments).collect()} == got
    stayed = churn.churn_scores(customers.where("status = 'active'"), contracts, incidents, moments).collect()
    assert stayed and all(0 < r.churn_score < 0.01 for r in stayed)
    new = churn.churn_scores(spark.createDataFrame([("N", None, day(2024, 9, 1))], customers.schema), contracts, incidents, moments).collect()
    assert [tuple(r) for r in new] == [("N", None, 0.5)]


def test_churn_scores_follow_other_work_of_the_session(spark):
    """Streams and observed metrics leave something in the session that can't be sent to tasks."""
    assert spark.range(3).observe(Observation(), F.count("*").alias("n")).count() == 3
    day = dt.datetime
    customers = spark.createDataFrame([(f"C{i}", status, day(2024, month, 1)) for i in range(8) for status, month in
                                       [("active", 1)] + [("terminated", 5)] * (i % 4 == 0)],
                                      "custID string, status string, changed_at timestamp_ntz")
    contracts = spark.createDataFrame([], "contract_id string, cust_id string, status string, changed_at timestamp_ntz")
    incidents = spark.createDataFrame([], "inc_id string, customer_ref string, reported_at timestamp_ntz")
    rows = churn.churn_scores(customers, contracts, incidents, [day(2024, 4, 1), day(2024, 7, 1)]).collect()
    # no trait differs, so each score is the share that left
    assert {r.customer_id for r in rows} == {f"C{i}" for i in range(8) if i % 4}
    assert all(abs(r.churn_score - (8 * 0.25 + 0.5) / 9) < 1e-3 for r in rows)


def test_rows_found_by_key_are_joined_without_moving_again(spark, tmp_path, capsys):
    path = str(tmp_path / "kept")
    replace_rows(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int"), path, "k")
    ids = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "id string")
    assert sorted(r.v for r in stored_rows(ids, path, "k").collect()) == [1, 3]
    found = stored_rows(ids, path, "k", nulls=False)
    assert [tuple(r) for r in found.collect()] == [("a", 1)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored_rows(ids, path, "k", nulls=False).join(spark.createDataFrame([("a", "x")], "k string, w string"), "k").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # the stored rows, the ids and the other table are each dealt by key once
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3

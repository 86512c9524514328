"""Time-line operators on rows made up for the test, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.operators.groups import linked_groups
from tidemark.operators.timeline import as_of_join, covered_time, running_total

START = dt.datetime(2023, 11, 20)


def moments(rng: random.Random, n: int) -> list[dt.datetime]:
    return [START + dt.timedelta(hours=rng.randrange(4000)) for _ in range(n)]


def test_covered_time_across_months(spark):
    rng, rows = random.Random(1), []
    for key in ("busy", "idle", "busy", None):
        for at in moments(rng, 60 if key == "busy" else 5):
            rows.append((key, at, at + dt.timedelta(hours=rng.choice([0, 1, 24, 900]) if key != "idle" else -1)))
    midnight = dt.datetime(2024, 2, 1)
    rows += [("touch", midnight - dt.timedelta(days=40), midnight), ("touch", midnight, midnight + dt.timedelta(microseconds=1))]
    want = {}
    for key in {r[0] for r in rows}:
        parts: list[list] = []
        for _, a, b in sorted(r for r in rows if r[0] == key and r[2] > r[1]):
            if parts and a <= parts[-1][1]:
                parts[-1][1] = max(b, parts[-1][1])
            else:
                parts.append([a, b])
        if parts:
            sizes = [(b - a) // dt.timedelta(microseconds=1) for a, b in parts]
            want[key] = (sum(sizes), max(sizes))
    got = covered_time(spark.createDataFrame(rows, "k string, a timestamp_ntz, b timestamp_ntz"), "k", "a", "b").collect()
    assert {r.k: (r.covered, r.longest) for r in got} == want


def test_running_total_and_lookup(spark):
    rng = random.Random(2)
    changes = list({(rng.choice("ab"), at): i for i, at in enumerate(moments(rng, 200))}.items())
    rows = [(k, at, i) for (k, at), i in changes]
    feed = spark.createDataFrame(rows, "k string, at timestamp_ntz, n int")
    totals = {(r.k, r.at): r.n for r in running_total(feed.union(feed), "k", "at", "n").collect()}
    assert totals == {(k, at): 2 * sum(n for o, t, n in rows if o == k and t <= at) for k, at, _ in rows}
    facts = [(i, rng.choice(["a", "b", "c", None]), at) for i, at in enumerate(moments(rng, 100))] + [(999, "a", rows[0][1]), (1000, *rows[0][:2])]
    got = as_of_join(spark.createDataFrame(facts, "id int, who string, seen timestamp_ntz"), feed.withColumnRenamed("k", "who"),
                     "who", "seen", "at", ["n"]).collect()
    want = {i: max(((t, n) for o, t, n in rows if o == k and t <= at), default=(None, None))[1] for i, k, at in facts}
    assert len(got) == len(facts) and {r.id: r.n for r in got} == want


def test_groups_follow_long_chains(spark):
    # a chain of 300, a value shared by many, and members without links
    rows = [(f"c{i:03}", f"d{j}") for i in range(300) for j in (i, i + 1)] + [(f"s{i}", "same") for i in range(500)] + [("x", None), ("y", "own")]
    random.Random(3).shuffle(rows)
    got = {r.m: r.group_id for r in linked_groups(spark.createDataFrame(rows, "m string, d string"), "m", "d").collect()}
    assert got == {**{f"c{i:03}": "c000" for i in range(300)}, **{f"s{i}": "s0" for i in range(500)}, "x": "x", "y": "y"}

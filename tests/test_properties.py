"""Random event logs (made up by Hypothesis) checked against brute force in plain Python.

Splitting hot keys is forced with a tiny ``target_rows``, so the range
boundaries are exercised on every example.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from crowdflow.operators import occupancy as oc
from crowdflow.operators import patterns as pt
from crowdflow.operators import reports as rp
from tests.golden import events_df

BASE = dt.datetime(2026, 4, 1, 10, 0, 0)
ACTIONS = ["in", "out", "IN", "scan", None]
AREAS = ["A", "B", "C ", None]
USERS = ["u1", "u2", None]

event = st.tuples(st.integers(0, 400), st.sampled_from(AREAS), st.sampled_from(ACTIONS), st.sampled_from(USERS))
logs = st.lists(event, min_size=1, max_size=60)


def build(raw):
    return [(i + 1, BASE + dt.timedelta(seconds=s), a, act, u) for i, (s, a, act, u) in enumerate(raw)]


def ordered(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[1], r[0]))
    return groups


def brute_stays(rows):
    out = []
    for (u, a), g in ordered(rows, lambda r: (r[4], r[2])).items():
        for x, y in zip(g, g[1:]):
            if x[3] == "in" and y[3] == "out":
                out.append((u, a, x[1], y[1]))
    return sorted(out, key=repr)


def brute_routes(rows):
    out = []
    for u, g in ordered(rows, lambda r: r[4]).items():
        for x, y in zip(g, g[1:]):
            if x[3] == "out" and y[3] == "in" and x[2] is not None and y[2] is not None and x[2] != y[2]:
                out.append((u, x[2], y[2], y[1]))
    return sorted(out, key=repr)


def brute_running(rows):
    out = {}
    for _, g in ordered([r for r in rows if r[2] is not None], lambda r: r[2]).items():
        total = 0
        for r in g:
            total += 1 if r[3] == "in" else -1
            out[r[0]] = max(0, total)
    return out


def brute_late(rows):
    mark, late = None, []
    for r in sorted(rows, key=lambda r: r[0]):
        if mark is not None and (mark - r[1]).total_seconds() > 5:
            late.append(r[0])
        mark = r[1] if mark is None else max(mark, r[1])
    return late


@settings(max_examples=6, deadline=None)
@given(logs, st.sampled_from([1, 4, 2_000_000]))
def test_pairs_match_brute_force(spark, raw, target):
    rows = build(raw)
    ev = events_df(spark, rows)
    got = sorted(((r.user_id, r.area_id, r.entry_time, r.exit_time) for r in pt.stays(ev, target).collect()), key=repr)
    assert got == brute_stays(rows)
    got = sorted(((r.user_id, r.from_area, r.to_area, r.route_time) for r in pt.routes(ev, target).collect()), key=repr)
    assert got == brute_routes(rows)


@settings(max_examples=6, deadline=None)
@given(logs, st.sampled_from([1, 3, 2_000_000]))
def test_running_occupancy_and_lateness_match_brute_force(spark, raw, target):
    rows = build(raw)
    ev = events_df(spark, rows)
    got = {r.seq: r.n for r in oc.running_occupancy(ev, target).collect()}
    assert got == brute_running(rows)
    assert all(v >= 0 for v in got.values())
    late = sorted(r.seq for r in rp.late_events(ev, target_rows=target).collect())
    assert late == brute_late(rows)


def test_hot_keys_are_cut_by_rows_whatever_their_values(spark):
    from pyspark.sql import functions as F

    from crowdflow.operators.sequence import PART, split_hot_keys

    even = spark.range(20_000).select(F.lit("even").alias("k"), F.col("id").alias("v"))
    outlier = spark.range(20_000).select(F.lit("far").alias("k"), F.when(F.col("id") == 0, 10**15).otherwise(F.col("id")).alias("v"))
    many = spark.range(5_000 * 3).select(F.concat(F.lit("m"), F.col("id") % 5_000).alias("k"), F.col("id").alias("v"))
    tagged, split = split_hot_keys(even.union(outlier), ["k"], "v", 1000)
    assert split and tagged.groupBy("k", PART).count().agg(F.max("count")).first()[0] <= 2000
    assert tagged.count() == 40_000
    tagged, _ = split_hot_keys(many, ["k"], "v", 1)
    assert tagged.where(F.col(PART) == 0).isEmpty()


def test_hot_keys_of_any_size_get_small_ranges(spark):
    from pyspark.sql import functions as F

    from crowdflow.operators.sequence import PART, split_hot_keys

    # 20,000 rows in ranges of about 10, and a key of which nearly all rows share the highest value.
    rows = spark.range(20_000).select(F.lit("a").alias("k"), F.col("id").alias("v")).union(
        spark.range(1_000).select(F.lit("b"), F.least(F.col("id"), F.lit(5))))
    tagged, _ = split_hot_keys(rows, ["k"], "v", 10)
    parts = tagged.groupBy("k", PART).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    found = [tuple(r) for r in parts.orderBy("k", PART).select("k", "n", "low", "high").collect()]
    assert max(n for k, n, _, _ in found if k == "a") <= 20
    assert found[-1] == ("b", 995, 5, 5) and sum(n for _, n, _, _ in found) == 21_000
    assert all(x[3] < y[2] for x, y in zip(found, found[1:]) if x[0] == y[0])


def test_late_events_are_listed_once_however_often_they_come(spark):
    # Made-up arrivals, each two or three times, with wide gaps between their numbers.
    rows = [(seq, BASE + dt.timedelta(seconds=s), "A", "in", "u") for seq, s in
            [(1, 100), (2, 96), (3, 94), (70_000, 90), (70_001, 200), (1 << 41, 190), ((1 << 41) + 1, 195)]]
    ev = events_df(spark, rows * 2 + rows[2:5])
    for size in (2, 65_536):
        late = rp.late_events(ev, target_rows=size).select("seq", "lateness_ms").collect()
        assert sorted(map(tuple, late)) == [(3, 6_000), (70_000, 10_000), (1 << 41, 10_000)]

"""Hand-worked results on the golden event log, on the plain and the split paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from crowdflow.operators import occupancy as oc
from crowdflow.operators import patterns as pt
from crowdflow.operators import reports as rp
from crowdflow.operators import traffic as tr
from crowdflow.operators.thresholds import join_thresholds
from tests.golden import events_df, t

# target_rows=3 forces every area and visitor above three events to be split
# into time ranges, which must not change any result.
SPLITS = [2_000_000, 3, 1]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_net_and_floored_occupancy(spark):
    ev = events_df(spark)
    assert rows(oc.occupancy(ev, clamp=False), "area_id", "current_visitors") == [("A", 0), ("B", 2), ("C", -1)]
    assert rows(oc.occupancy(ev), "area_id", "current_visitors") == [("A", 0), ("B", 2), ("C", 0)]


@pytest.mark.parametrize("target", SPLITS)
def test_stays(spark, target):
    got = rows(pt.stays(events_df(spark), target_rows=target),
               "user_id", "area_id", "entry_time", "exit_time", "duration_minutes")
    assert got == [
        ("u1", "A", t("10:00:00"), t("10:02:30"), 2),
        ("u1", "B", t("10:02:30"), t("10:06:30"), 4),
        ("u2", "A", t("10:00:20"), t("10:04:20"), 4),
        ("u3", "B", t("10:00:50"), t("10:01:10"), 0),
    ]


@pytest.mark.parametrize("target", SPLITS)
def test_routes(spark, target):
    got = rows(pt.routes(events_df(spark), target_rows=target),
               "user_id", "from_area", "to_area", "route_time", "travel_time_minutes")
    assert got == [("u1", "A", "B", t("10:02:30"), 0), ("u3", "B", "A", t("10:05:00"), 3)]


def test_traffic_windows(spark):
    got = rows(tr.traffic(events_df(spark)), "area_id", "window_end", "in_count", "out_count")
    expected = {
        "A": [("10:01", 3, 0), ("10:03", 0, 1), ("10:05", 0, 1), ("10:06", 1, 0), ("10:07", 0, 1)],
        "B": [("10:01", 1, 0), ("10:02", 0, 1), ("10:03", 1, 0), ("10:04", 1, 0), ("10:07", 0, 1), ("10:08", 1, 0)],
        "C": [("10:01", 0, 1), ("10:02", 0, 1), ("10:04", 1, 0)],
    }
    flat = sorted((a, t(f"{w}:00"), i, o) for a, ws in expected.items() for w, i, o in ws)
    assert got == flat


@pytest.mark.parametrize("target", SPLITS)
def test_unmatched_and_open(spark, target):
    ev = events_df(spark)
    assert rows(pt.unmatched_exits(ev, target_rows=target), "seq") == [(5,), (6,), (15,)]
    assert rows(pt.open_stays(ev, target_rows=target), "seq") == [(10,), (11,), (17,)]


@pytest.mark.parametrize("target", SPLITS)
def test_late_events_split(spark, target):
    shuffled = [(s, ts, a, act, u) for (s, ts, a, act, u) in [
        (1, t("10:00:10"), "A", "in", "u1"), (2, t("10:01:30"), "A", "in", "u1"),
        (3, t("10:01:25"), "A", "in", "u1"), (4, t("10:01:24.999"), "A", "in", "u1"),
        (5, t("10:00:20"), "A", "in", "u1")]]
    late = rp.late_events(events_df(spark, shuffled), target_rows=target)
    assert rows(late, "seq", "lateness_ms") == [(4, 5001), (5, 70000)]


def test_peak_occupancy_first_time(spark):
    ev = events_df(spark)
    got = rows(oc.peak_occupancy_daily(ev), "area_id", "peak_visitors", "peak_time")
    assert got == [("A", 3, t("10:00:20")), ("B", 2, t("10:03:20")), ("C", 0, t("10:00:59.999"))]


def test_running_totals_split_equals_plain(spark, sf0001):
    from crowdflow.plans.batch import events
    ev = events(spark, sf0001)
    plain = oc.running_occupancy(ev).select("seq", "n").collect()
    split = oc.running_occupancy(ev, target_rows=50).select("seq", "n").collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, split))


def test_stays_split_equals_plain(spark, sf0001):
    from crowdflow.plans.batch import events
    ev = events(spark, sf0001)
    cols = ["user_id", "area_id", "entry_time", "exit_time"]
    plain = pt.stays(ev).select(*cols).collect()
    split = pt.stays(ev, target_rows=20).select(*cols).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, split))
    assert len(plain) > 100


def test_top_paths_matches_direct_count(spark, sf0001):
    from crowdflow.plans.batch import stays
    st = stays(spark, sf0001)
    direct = (rp.visit_paths(st).where(F.col("stops") >= 2).groupBy("path").count()
              .orderBy(F.desc("count"), "path").limit(10).collect())
    got = rp.top_paths(st, 10).collect()
    assert [(list(r.path), r.visits) for r in got] == [(list(r.path), r["count"]) for r in direct]


def test_trends_start_and_end_where_asked_but_count_from_the_beginning(spark):
    # The golden day starts at 10:00; one-minute windows give several points.
    for trend in (oc.occupancy_trend, oc.park_occupancy_trend):
        full = trend(events_df(spark), "1 minute").collect()
        ends = sorted({r.window_end for r in full})
        part = trend(events_df(spark), "1 minute", ends[0], ends[2]).collect()
        assert sorted(part, key=str) == sorted((r for r in full if ends[0] < r.window_end <= ends[2]), key=str)
        assert part

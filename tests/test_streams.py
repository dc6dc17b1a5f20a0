"""Streams over several deliveries equal the batch results.

The golden log is delivered as three files, so stays and moves span
micro-batches; a final made-up marker event far in the future advances the
watermark past every real event so the last pairs and windows close.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crowdflow import schemas
from crowdflow.operators import patterns as pt
from crowdflow.operators import traffic as tr
from crowdflow.plans import streams
from crowdflow.sinks.logs import read_log
from crowdflow.sources.streams import read_event_stream
from crowdflow.streaming import jobs
from tests.golden import EVENTS, events_df, limits_df

MARKER = (-1, dt.datetime(2100, 1, 1), None, None, None)


def deliver(spark, batches):
    folder = tempfile.mkdtemp(prefix="crowdflow-test-")
    for i, rows in enumerate(batches):
        part = f"{folder}/tmp{i}"
        spark.createDataFrame(rows, schemas.EVENT).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        target = f"{folder}/d{i:03d}.parquet"
        os.rename(f"{part}/{name}", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


@pytest.fixture(scope="module")
def golden_source(spark):
    return deliver(spark, [EVENTS[:5], EVENTS[5:11], EVENTS[11:], [MARKER]])


def as_set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_stays_equal_batch(spark, golden_source):
    cols = ["user_id", "area_id", "entry_time", "exit_time", "duration_minutes"]
    got = streams.stays(spark, golden_source, "d*.parquet", per_trigger=1)
    assert as_set(got, cols) == as_set(pt.stays(events_df(spark)), cols)


def test_stream_routes_equal_batch(spark, golden_source):
    cols = ["user_id", "from_area", "to_area", "route_time", "travel_time_minutes"]
    got = streams.routes(spark, golden_source, "d*.parquet", per_trigger=1)
    assert as_set(got, cols) == as_set(pt.routes(events_df(spark)), cols)


def test_stream_occupancy_and_alerts(spark, golden_source):
    occ = streams.occupancy(spark, golden_source, "d*.parquet", per_trigger=1)
    assert as_set(occ, ["area_id", "current_visitors"]) == [("A", 0), ("B", 2), ("C", 0)]


def test_every_event_is_counted_or_listed_as_late(spark):
    t = lambda s: dt.datetime.fromisoformat(f"2025-01-01 10:{s}")
    # Made-up deliveries. The newest event time is 10:01:31.000400 when the third arrives: seq 5 is exactly 5 s
    # behind it and counts, seq 6 is a microsecond later than that, seq 7 a microsecond earlier and late.
    batches = [
        [(1, t("00:10"), "A", "in", "u"), (2, t("01:30"), "A", "in", "u")],
        [(3, t("01:31.000400"), "A", "out", "u"), (3, t("01:31.000400"), "A", "out", "u")],
        [(4, t("00:20"), "A", "in", "u"), (5, t("01:26.000400"), "A", "in", "u"), (6, t("01:26.000401"), "B", "in", "u"),
         (7, t("01:26.000399"), "A", "in", "u"), (1, t("00:10"), "A", "in", "u")],
        [(8, t("03:00"), "A", "in", "u"), (4, t("00:20"), "A", "in", "u")],
        [MARKER],
    ]
    source = deliver(spark, batches)
    out = tempfile.mkdtemp(prefix="crowdflow-test-out-")
    streams.drain(jobs.start_traffic(read_event_stream(spark, source, 1), f"{out}/traffic", f"{out}/ck", streams.DRAIN))
    late = read_log(spark, jobs.late_path(f"{out}/traffic"), schemas.EVENT)
    assert sorted(r.seq for r in late.collect()) == [4, 7]
    everything = events_df(spark, [r for b in batches[:-1] for r in b]).dropDuplicates(["seq"])
    kept = everything.join(late.select("seq"), "seq", "left_anti")
    cols = ["area_id", "window_end", "in_count", "out_count"]
    assert as_set(read_log(spark, f"{out}/traffic", schemas.TRAFFIC), cols) == as_set(tr.traffic(kept), cols)


def test_live_jobs_start_and_drain(spark, sf0001):
    from crowdflow.sources.streams import read_gate_stream
    from crowdflow.sources.tables import read_thresholds
    from crowdflow.streaming.live import start_live_jobs

    root = tempfile.mkdtemp(prefix="crowdflow-test-live-")
    started = start_live_jobs(read_gate_stream(spark, sf0001, glob="gate_messages.parquet"),
                              read_thresholds(spark, sf0001), root, streams.DRAIN)
    streams.drain(*started.values())
    occ = spark.read.parquet(f"{root}/occupancy")
    assert occ.count() > 0
    assert spark.read.parquet(f"{root}/quarantine").count() > 0


def test_stream_alerts_delete_cleared_areas(spark):
    from crowdflow.sinks.logs import KeyedTable

    t = lambda s: dt.datetime.fromisoformat(f"2025-01-01 10:{s}")
    # Made-up deliveries: area A becomes red, then empties; B stays yellow.
    batches = [
        [(1, t("00:00"), "A", "in", "u1"), (2, t("00:01"), "A", "in", "u2"), (3, t("00:02"), "A", "in", "u3")],
        [(4, t("00:03"), "B", "in", "u4"), (5, t("00:04"), "B", "in", "u5")],
        [(6, t("00:05"), "A", "out", "u1"), (7, t("00:06"), "A", "out", "u2"), (8, t("00:07"), "A", "out", "u3")],
    ]
    source = deliver(spark, batches)
    out = tempfile.mkdtemp(prefix="crowdflow-test-out-")
    table = KeyedTable(f"{out}/alerts", ["area_id"], [f.name for f in schemas.ALERTS.fields])
    streams.drain(jobs.start_alerts(read_event_stream(spark, source, 1), limits_df(spark), table, f"{out}/ck",
                                    streams.DRAIN))
    final = table.read(spark).collect()
    assert [(r.area_id, r.current_visitors) for r in final] == [("B", 2)]
    history = spark.read.parquet(f"{out}/alerts").where(F.col("area_id") == "A").collect()
    assert any(r.alert_level == "红色警戒" for r in history) and any(r._delete for r in history)


def test_stays_span_a_restart(spark):
    source = deliver(spark, [EVENTS[:5], EVENTS[5:11], EVENTS[11:], [MARKER]])
    later = [f for f in sorted(os.listdir(source)) if f.endswith(".parquet")][1:]
    for name in later:
        os.rename(f"{source}/{name}", f"{source}/waiting-{name}")
    out = tempfile.mkdtemp(prefix="crowdflow-test-out-")
    streams.stays(spark, source, "d*.parquet", per_trigger=1, out=out)
    for name in later:
        os.rename(f"{source}/waiting-{name}", f"{source}/{name}")
    cols = ["user_id", "area_id", "entry_time", "exit_time", "duration_minutes"]
    got = streams.stays(spark, source, "d*.parquet", per_trigger=1, out=out)
    assert as_set(got, cols) == as_set(pt.stays(events_df(spark)), cols)


def test_alert_job_leaves_crowded_and_absent_areas(spark):
    folder = tempfile.mkdtemp(prefix="crowdflow-test-alerts-")
    # Made-up messages: A becomes red, B stays below its limit. The old table has alerts for B and for an area without events.
    reads = [("A", "in")] * 4 + [("B", "in"), ("B", "in"), ("B", "out")]
    payload = '{"event_time":"2025-01-01T10:00:0%d.000","area_id":"%s","action":"%s","user_id":"u"}'
    messages = [(0, i, dt.datetime(2025, 1, 1, 10), None, bytearray((payload % (i, *r)).encode())) for i, r in enumerate(reads)]
    old = [(a, dt.datetime(2024, 1, 1), 9, "红色警戒", "old") for a in ("B", "Z")]
    spark.createDataFrame(messages, schemas.GATE_MESSAGE).write.parquet(f"{folder}/gate_messages.parquet")
    limits_df(spark).write.parquet(f"{folder}/area_thresholds.parquet")
    spark.createDataFrame(old, schemas.ALERTS).write.parquet(f"{folder}/alert_sink.parquet")
    final = {r.area_id: (r.current_visitors, r.alert_level, r.alert_message) for r in streams.alert_job_stored(spark, folder).collect()}
    assert final == {"A": (4, "红色警戒", "【红色警戒】区域: A, 当前人数: 4, 已超过阈值: 2人, 请相关人员注意！"), "Z": (9, "红色警戒", "old")}

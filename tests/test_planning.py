"""Hand-worked results of the planning and control reports. All events and tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from crowdflow import schemas
from crowdflow.operators.audit import table_differences
from crowdflow.operators.crowding import crowding_countdown, crowding_sources, limit_backtest
from crowdflow.operators.forecast import forecast_entries, forecast_errors
from crowdflow.operators.occupancy import running_occupancy, trend_panel
from crowdflow.operators.people import people_inside, reset_occupancy
from crowdflow.plans import batch
from crowdflow.sinks.logs import KeyedTable
from tests.golden import events_df, limits_df, t


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_trend_panel_fills_minutes_and_ignores_the_range(spark):
    ev = events_df(spark, [(1, t("10:00:30"), "A", "in", "u"), (2, t("10:03:00"), "A", "in", "u"), (3, t("10:04:59"), "B", "out", "u"),
                           (4, t("10:05:10"), "B", "in", "u"), (5, t("10:05:20"), "B", "in", "u"), (6, t("10:09:00"), "C", "in", "u")])
    panel = rows(trend_panel(ev, "2025-01-01 10:02:00", "2025-01-01 10:07:00"))
    a = [("A", t(f"10:0{m}:00"), n) for m, n in ((3, 1), (4, 2), (5, 2), (6, 2), (7, 2))]
    assert panel == a + [("B", t("10:05:00"), 0), ("B", t("10:06:00"), 1), ("B", t("10:07:00"), 1)]
    assert rows(trend_panel(ev, "2025-01-01 10:05:00", "2025-01-01 10:07:00")) == [r for r in panel if r[1] > t("10:05:00")]


def test_an_entry_follows_an_exit_of_the_same_time(spark):
    ev = events_df(spark, [
        (9, t("10:00:00"), "A", "out", "moved"), (2, t("10:00:00"), "B", "in", "moved"),
        (3, t("10:00:00"), "A", "in", "twice"), (4, t("10:00:00"), "C", "in", "twice"),
        (5, t("09:00:00"), "A", "in", "left"), (6, t("10:00:00"), "A", "scan", "left"),
        (7, t("09:00:00"), None, "in", "unknown"), (7, t("09:00:00"), None, "in", "unknown"), (8, t("11:00:00"), "A", "in", "later")])
    inside = people_inside(ev, "2025-01-01 11:00:00")
    assert rows(inside) == [("moved", "B", t("10:00:00")), ("twice", "C", t("10:00:00")), ("unknown", None, t("09:00:00"))]
    prior = spark.createDataFrame([("A", 7), ("Z", None)], schemas.OCCUPANCY)
    assert rows(reset_occupancy(inside, ev, prior, "2025-01-01 11:00:00")) == [
        ("A", 0, 7), ("B", 1, None), ("C", 1, None), ("Z", 0, None)]


def test_crowding_sources_count_each_move_once(spark):
    episodes = spark.createDataFrame([("A", t("10:00:00"), t("12:30:00")), ("A", t("13:00:00"), None), ("B", t("10:00:00"), t("10:00:00"))],
                                     "area_id string, start_time timestamp, end_time timestamp")
    times = [("X", "A", "10:00:00"), ("X", "A", "12:29:59"), ("X", "A", "12:30:00"), ("Y", "A", "14:10:00"), ("Y", "A", "14:10:00"),
             ("X", "B", "10:00:00"), ("Y", "A", "09:59:59")]
    moves = spark.createDataFrame([(a, b, t(c)) for a, b, c in times], "from_area string, to_area string, route_time timestamp")
    newest = moves.select(F.col("route_time").alias("event_time"))
    for minutes in (1, 60, 10_000):
        assert rows(crowding_sources(moves, episodes, newest, minutes)) == [("A", "X", 2, 50.0), ("A", "Y", 2, 50.0)]


def test_backtest_of_limits(spark):
    times = ["10:00:00", "10:01:00", "10:02:00", "10:03:30", "10:05:00"]
    ev = events_df(spark, [(i, t(x), "A", "out" if i == 3 else "in", "u") for i, x in enumerate(times)]
                   + [(9, t("10:10:00"), None, "in", "u"), (10, t("10:08:00"), "below zero", "in", "u"), (11, t("10:08:00"), "no limit", "in", "u")])
    limits = spark.createDataFrame([("A", 0, 2, 4), ("below zero", 0, -1, 5), ("no limit", 0, None, 5), ("no event", 0, 1, 5)], schemas.THRESHOLDS)
    # A holds 1, 2, 3, 2 and 3 visitors from those times on, the last until 10:10.
    for target in (None, 2):
        found = rows(limit_backtest(running_occupancy(ev, target), limits, ev, (50, 100, 200)))
        assert sorted(found) == [("A", 50, 1, 9.0, 6.5), ("A", 100, 2, 6.5, 0.0), ("A", 200, 0, 0.0, 0.0),
                                 ("below zero", 50, 0, 2.0, 0.0), ("below zero", 100, 0, 2.0, 0.0), ("below zero", 200, 0, 2.0, 0.0)]


def test_copies_are_removed_while_events_are_ordered(spark):
    """Only the totals of the ranges of time need an aggregate over all events, and another one to sum them."""
    events = events_df(spark)
    run = running_occupancy(events.union(events), copies=True)
    assert run._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2
    assert sorted((r.seq, r.n, r.n_before) for r in run.collect()) == sorted(
        (r.seq, r.n, r.n_before) for r in running_occupancy(events).collect())


def test_countdown_to_the_limits(spark):
    ev = events_df(spark, [(i, t(f"10:0{i}:00"), "A", "in", "u") for i in range(2)] + [(5, t("08:00:00"), "B", "in", "u")])
    found = rows(crowding_countdown(ev, limits_df(spark), "2025-01-01 10:02:00", 4))
    assert found == [("A", 2, 0.5, 0.0, 0.0), ("B", 1, 0.0, None, None)]


def test_differences_name_missing_surplus_and_changed_rows(spark):
    schema = "k string, v long, w string"
    expected = spark.createDataFrame([("same", 1, None), ("new", 1, "a"), ("changed", 1, "a"), ("null", 0, "a"), (None, 1, "a")], schema)
    stored = spark.createDataFrame([("same", 1, None), ("old", 1, "a"), ("changed", 1, "b"), ("null", None, "a")], schema)
    assert rows(table_differences(expected, stored, ["k"], ["v", "w"])) == [
        ("changed", "different"), ("new", "missing"), ("null", "different"), ("old", "not_in_history")]


def test_a_second_report_replaces_the_same_dates(spark):
    path = tempfile.mkdtemp(prefix="crowdflow-test-report-") + "/report"
    table = KeyedTable(path, ["day"], ["day", "n"])
    table.replace(spark.createDataFrame([(1, 10), (2, 20)], "day int, n int"))
    table.replace(spark.createDataFrame([(2, 21), (3, 30)], "day int, n int"))
    assert rows(table.read(spark)) == [(1, 10), (2, 21), (3, 30)]


def test_forecast_learns_only_from_the_past(spark, sf001):
    ev = batch.events(spark, sf001, "event_time", "area_id", "action")
    forecast = forecast_entries(ev, batch.CUTOFF)
    assert rows(forecast) == rows(forecast_entries(ev.where(F.col("event_time") < batch.CUTOFF), batch.CUTOFF))
    assert forecast.count() == 168 * forecast.select("area_id").distinct().count()
    errors = forecast_errors(forecast, ev).first()
    assert errors.squared_error < 0.75 * errors.repeat_error


def test_forecast_repeats_the_day_where_history_is_short(spark):
    start = dt.datetime(2025, 1, 1)
    ev = events_df(spark, [(i, start + dt.timedelta(hours=h, minutes=5), "A", "in", "u") for i, h in enumerate([0, 0, 9, 24, 33, 33])])
    found = {r.hour_start: r.expected_entries for r in forecast_entries(ev, "2025-01-03 00:00:00", 48).collect()}
    assert len(found) == 48 and sum(found.values()) == 6
    assert found[dt.datetime(2025, 1, 3)] == found[dt.datetime(2025, 1, 4, 9)] == 1.5

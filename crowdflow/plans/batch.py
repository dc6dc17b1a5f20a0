"""Batch jobs over the stored tables in ``folder``.

Every job reads whole tables (``visitor_events``, ``gate_messages`` and the
limits and sink tables), removes redelivered copies by ``seq`` where events are
counted, and returns a lazy DataFrame.  Parameters default to the values the
live dashboards use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdflow import schemas
from crowdflow.operators import alerts as al
from crowdflow.operators import crowding as cr
from crowdflow.operators import occupancy as oc
from crowdflow.operators import patterns as pt
from crowdflow.operators import reports as rp
from crowdflow.operators import thresholds as th
from crowdflow.operators import traffic as tr
from crowdflow.operators.audit import table_differences
from crowdflow.operators.daily import daily_report
from crowdflow.operators.dedup import dedup_events
from crowdflow.operators.forecast import forecast_entries, forecast_errors
from crowdflow.operators.people import people_inside, reset_occupancy
from crowdflow.session import run_dir
from crowdflow.sinks.logs import KeyedTable
from crowdflow.sources import gate
from crowdflow.sources.tables import read_events, read_gate_messages, read_table, read_thresholds
from crowdflow.sources.wire import encode_events, publish_events

# Instant used for backfills and audits of occupancy.
AS_OF = "2026-04-15 12:00:00"
# Instant of roll calls and the hour that the trend chart shows.
NOW = "2026-04-18 05:00:00"
SHOWN = (NOW, "2026-04-18 06:00:00")
# Start of the week that is forecast.
CUTOFF = "2026-04-22 00:00:00"
# Fixed clock for reproducible alert tables; live jobs use the processing clock.
ALERT_CLOCK = "2026-04-29 00:00:00"


def events(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Distinct events of ``visitor_events``; with ``columns``, only ``seq`` and those."""
    return dedup_events(read_events(spark, folder), list(columns) or None)


def _raw(spark, folder):
    """The stored events with copies, for jobs that remove them where they order events."""
    return read_events(spark, folder)


def _area_events(spark, folder):
    """The stored events with copies and without their visitors."""
    return _raw(spark, folder).select("seq", "event_time", "area_id", "action")


def _limits(spark, folder):
    return read_thresholds(spark, folder)


# --- events, decoding and data quality -------------------------------------------------

def event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered event: redelivered copies (equal seq) removed."""
    return events(spark, folder)


def decode_gate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every gate message decoded into event fields, undecodable payloads kept as corrupt_record."""
    return gate.decode_messages(read_gate_messages(spark, folder))


def decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become events (NULL, undecodable or without event time), with raw payload."""
    return gate.quarantine(read_gate_messages(spark, folder))


def decode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Fail-fast decoding: raises on the first undecodable message."""
    return gate.decode_strict(read_gate_messages(spark, folder))


def event_replay_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events encoded as wire JSON payloads, keyed by seq."""
    return encode_events(events(spark, folder))


def action_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Events per raw action value, with how occupancy and traffic treat each value."""
    return rp.action_quality(events(spark, folder, "action"))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events more than 5 s of event time behind earlier arrivals, with their lateness."""
    return rp.late_events(_raw(spark, folder))


def threshold_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Limits rows with missing values or values out of order."""
    return th.threshold_problems(_limits(spark, folder))


def areas_without_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Areas seen in events that fall back to the default limits, and why."""
    return th.areas_without_limits(events(spark, folder, "area_id"), _limits(spark, folder))


# --- occupancy -------------------------------------------------------------------------

def occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Current floored occupancy per area."""
    return oc.occupancy(events(spark, folder, "area_id", "action"))


def occupancy_net(spark: SparkSession, folder: str) -> DataFrame:
    """Net occupancy per area, not floored (may be negative)."""
    return oc.occupancy(events(spark, folder, "area_id", "action"), clamp=False)


def occupancy_as_of(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Floored occupancy per area from the events before ``as_of``."""
    return oc.occupancy_as_of(events(spark, folder, "event_time", "area_id", "action"), as_of)


def park_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Total visitors in the park: sum of floored area counts."""
    return oc.park_occupancy(occupancy(spark, folder))


def park_alert(spark: SparkSession, folder: str, park_limit: int = 150) -> DataFrame:
    """Whether the park total is above a park-wide limit."""
    return oc.park_alert(park_occupancy(spark, folder), park_limit)


def occupancy_trend(spark: SparkSession, folder: str, since=None, until=None) -> DataFrame:
    """Floored occupancy per area at the end of each hour with events, for hours that end after ``since`` and by ``until``."""
    return oc.occupancy_trend(events(spark, folder, "event_time", "area_id", "action"), "1 hour", since, until)


def trend_panel(spark: SparkSession, folder: str, since: str = SHOWN[0], until: str = SHOWN[1]) -> DataFrame:
    """Floored occupancy per area at the end of every minute between ``since`` and ``until``, without gaps."""
    return oc.trend_panel(events(spark, folder, "event_time", "area_id", "action"), since, until)


def evacuation_list(spark: SparkSession, folder: str, as_of: str = NOW) -> DataFrame:
    """Every visitor still inside at ``as_of`` with the area last entered."""
    return people_inside(_raw(spark, folder), as_of)


def park_occupancy_trend(spark: SparkSession, folder: str, since=None, until=None) -> DataFrame:
    """Park total at the end of each hour with any event, for hours that end after ``since`` and by ``until``."""
    return oc.park_occupancy_trend(events(spark, folder, "event_time", "area_id", "action"), "1 hour", since, until)


def peak_occupancy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Highest floored occupancy per area and day, and when it was first reached."""
    return oc.peak_occupancy_daily(_area_events(spark, folder), copies=True)


# --- traffic ---------------------------------------------------------------------------

def traffic_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Exact entries and exits per area and one-minute window."""
    return tr.traffic(events(spark, folder, "event_time", "area_id", "action"), "1 minute")


def traffic_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact entries and exits per area and hour."""
    return tr.traffic(events(spark, folder, "event_time", "area_id", "action"), "1 hour")


def traffic_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, exits and other reads per area and UTC day."""
    return tr.traffic_daily(events(spark, folder, "event_time", "area_id", "action"))


def net_flow_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Entries minus all other events per area and ten-second window."""
    return tr.net_flow(events(spark, folder, "event_time", "area_id", "action"), "10 seconds")


def park_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and exits across the park per one-minute window."""
    return tr.park_traffic(events(spark, folder, "event_time", "action"), "1 minute")


def peak_entry_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest minutes by entries per area and day."""
    return tr.peak_entry_minutes(traffic_per_minute(spark, folder), 3)


# --- limits and alerts -----------------------------------------------------------------

def thresholds_inline(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy with limits from the fixed inline mapping."""
    return th.with_inline_thresholds(occupancy(spark, folder))


def thresholds_join(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy with limits from the limits table, defaults where unusable."""
    return th.join_thresholds(occupancy(spark, folder), _limits(spark, folder))


def current_alerts(spark: SparkSession, folder: str, as_of: str = ALERT_CLOCK) -> DataFrame:
    """Yellow and red alerts for crowded areas, stamped with ``as_of``."""
    return al.current_alerts(thresholds_join(spark, folder), as_of)


def sql_view_alerts(spark: SparkSession, folder: str, as_of: str = ALERT_CLOCK) -> DataFrame:
    """The current-alert query answered in SQL over two registered views."""
    occ = occupancy(spark, folder)
    al.register_views(spark, occ, th.join_thresholds(occ, _limits(spark, folder)))
    return al.alerts_from_views(spark, as_of)


def area_saturation(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of capacity and a green/yellow/red band per area."""
    return al.saturation(thresholds_join(spark, folder))


def alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row each time an area's level rises or changes to yellow or red."""
    return al.alert_log(_area_events(spark, folder), _limits(spark, folder), copies=True)


def recent_alerts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The newest ``k`` rows of the alert history."""
    return al.recent_alerts(alert_log(spark, folder), k)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Periods above the warning limit per area, with peak and whether red was reached."""
    return al.alert_episodes(_area_events(spark, folder), _limits(spark, folder), copies=True)


def crowding_countdown(spark: SparkSession, folder: str, as_of: str = NOW, span_minutes: int = 30) -> DataFrame:
    """Minutes until each area passes its limits at the present rate of arrivals."""
    counted = events(spark, folder, "event_time", "area_id", "action")
    return cr.crowding_countdown(counted, _limits(spark, folder), as_of, span_minutes)


def limit_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how long each area would have been in alarm under stricter and looser limits."""
    run = oc.running_occupancy(_area_events(spark, folder), copies=True)
    return cr.limit_backtest(run, _limits(spark, folder), _raw(spark, folder).select("event_time"))


def crowding_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For each area, the share of moves by origin that came in while it was crowded."""
    newest = _raw(spark, folder).select("event_time")
    return cr.crowding_sources(routes(spark, folder), alert_episodes(spark, folder), newest)


# --- stays, moves and itineraries ------------------------------------------------------

def stays(spark: SparkSession, folder: str) -> DataFrame:
    """Entry directly followed by exit of the same visitor and area, with whole minutes."""
    return pt.stays(_raw(spark, folder), copies=True)


def routes(spark: SparkSession, folder: str) -> DataFrame:
    """Exit directly followed by the same visitor's entry elsewhere, with travel minutes."""
    return pt.routes(_raw(spark, folder), copies=True)


def unmatched_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Exits that close no stay: the orphan reads behind negative occupancy."""
    return pt.unmatched_exits(_raw(spark, folder), copies=True)


def open_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Entries not yet closed when the data ends: visitors still inside."""
    return pt.open_stays(_raw(spark, folder), copies=True)


def adjacent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Example use of the generic matcher: consecutive reads of one badge at one area
    with the same raw action (double taps and repeated entries), with the gap between them."""
    return pt.match_pairs(
        _raw(spark, folder), ["user_id", "area_id"], ["event_time", "seq"],
        first=F.col("action").isNotNull(),
        second=F.col("next.action") == F.col("action"),
        measures=[F.col("user_id"), F.col("area_id"), F.col("action"),
                  F.col("seq").alias("first_seq"), F.col("next.seq").alias("second_seq"),
                  F.col("event_time").alias("first_time"), F.col("next.event_time").alias("second_time"),
                  ((F.unix_micros(F.col("next.event_time")) - F.unix_micros("event_time")) / 1000)
                  .cast("bigint").alias("gap_ms")],
        fields=["seq", "event_time", "action"], copies=True)


def avg_stay_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean length of stays per area, in minutes and seconds."""
    return rp.avg_stay_by_area(stays(spark, folder))


def avg_park_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Number of visits, mean visit length and mean stops per visit."""
    return rp.avg_park_visit(stays(spark, folder))


def visit_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit's first entry, last exit and ordered list of areas."""
    return rp.visit_paths(stays(spark, folder))


def top_paths(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent itineraries of two or more stops."""
    return rp.top_paths(stays(spark, folder), k)


def top_routes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent moves between two areas."""
    return rp.top_routes(routes(spark, folder), k)


def route_flow_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Moves and mean travel minutes per area pair and hour of arrival."""
    return rp.route_flow(routes(spark, folder), "1 hour")


def gate_reader_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and day: entries, exits, other reads, double taps and exit ratio."""
    return rp.reader_health(_raw(spark, folder), copies=True)


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The movement graph: moves and travel time per area pair."""
    return rp.route_counts(routes(spark, folder))


def stay_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Stays more than twice as long as the 99th percentile of their area."""
    return rp.stay_outliers(stays(spark, folder))


def stay_length_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Number and median length of stays per area and hour of entry."""
    return rp.stay_length_by_hour(stays(spark, folder))


def stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of stay minutes per area."""
    return rp.stay_quantiles(stays(spark, folder))


def stay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of stay minutes per area."""
    return rp.stay_quantiles_approx(stays(spark, folder))


def daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct visitors and entries per area and day."""
    return rp.daily_unique_visitors(events(spark, folder, "event_time", "area_id", "action", "user_id"))


def daily_unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct visitors per area and day, entries exact."""
    return rp.daily_unique_visitors_approx(events(spark, folder, "event_time", "area_id", "action", "user_id"))


# --- merges into the keyed result tables -----------------------------------------------

def _upserted(spark: SparkSession, prior: DataFrame, fresh: DataFrame, keys: list[str], delete_col: str | None = None) -> DataFrame:
    """Write a keyed table with its prior contents, upsert the fresh rows into it and return what it then holds."""
    table = KeyedTable(run_dir(spark, "upsert") + "/table", keys, prior.columns)
    table.seed(prior)
    table.upsert(fresh, 0, delete_col)
    return table.read(spark)


def sink_upsert_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """The occupancy table after upserting fresh occupancy by area."""
    return _upserted(spark, read_table(spark, folder, "area_stats_sink"), occupancy(spark, folder), ["area_id"])


def sink_upsert_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The traffic table after upserting fresh per-minute traffic by area and window."""
    prior = read_table(spark, folder, "traffic_sink")
    return _upserted(spark, prior, traffic_per_minute(spark, folder), ["area_id", "window_end"])


def sink_alert_retraction(spark: SparkSession, folder: str, as_of: str = ALERT_CLOCK) -> DataFrame:
    """The alert table after upserting current alerts and deleting cleared areas."""
    changes = al.alert_changes(thresholds_join(spark, folder), F.lit(as_of).cast("timestamp"))
    return _upserted(spark, read_table(spark, folder, "alert_sink"), changes, ["area_id"], "_delete")


def seed_area_limits(spark: SparkSession, folder: str) -> DataFrame:
    """The limits table after adding the default limits of areas that have no row yet."""
    prior = read_thresholds(spark, folder)
    missing = th.default_thresholds(spark).join(prior.select("area_id"), "area_id", "left_anti")
    return _upserted(spark, prior, missing, ["area_id"])


def event_replay_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Encode distinct events as wire JSON and publish one unkeyed message per event.

    Messages go to ``target`` (a folder; default a new one in the shared
    checkpoint folder) as compressed lines.  Returns ``seq`` with the published payload.
    """
    root = run_dir(spark, "replay-publish")
    events(spark, folder).write.parquet(f"{root}/events")  # read twice
    encoded = encode_events(spark.read.schema(schemas.EVENT).parquet(f"{root}/events"))
    publish_events(encoded, target or f"{root}/messages", "text", {"compression": "gzip"})
    return encoded


# --- jobs that write reports and repair tables -------------------------------------------

def live_table_audit_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rows of the live occupancy, traffic and alert tables that disagree with the event history.

    The list is written to ``target``, by default a new folder.
    """
    checks = {
        "area_stats_sink": (occupancy(spark, folder), ["area_id"], ["current_visitors"]),
        "traffic_sink": (traffic_per_minute(spark, folder), ["area_id", "window_end"], ["in_count", "out_count"]),
        "alert_sink": (current_alerts(spark, folder), ["area_id"], ["current_visitors", "alert_level"]),
    }
    path = target or run_dir(spark, "table-audit") + "/problems"
    for name, (expected, keys, values) in checks.items():
        found = table_differences(expected, read_table(spark, folder, name), keys, values)
        window_end = F.col("window_end") if "window_end" in keys else F.lit(None).cast("timestamp").alias("window_end")
        found.select(F.lit(name).alias("table_name"), "area_id", window_end, "problem").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def daily_park_report_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The daily report, written to the table at ``target`` (by default a new one), where it replaces the same dates."""
    report = daily_report(events(spark, folder, "event_time", "area_id", "action", "user_id"), park_occupancy_trend(spark, folder),
                          visit_paths(spark, folder), alert_log(spark, folder))
    table = KeyedTable(target or run_dir(spark, "daily-report") + "/report", ["report_date"], report.columns)
    table.replace(report)
    return table.read(spark)


def occupancy_reset_job(spark: SparkSession, folder: str, as_of: str = NOW, target: str | None = None) -> DataFrame:
    """The occupancy table reset to the people really inside each area, with each area's previous count.

    The record goes to ``target``, by default a new folder, as ``record``, and the new table beside it as ``occupancy``.
    """
    reset = reset_occupancy(evacuation_list(spark, folder, as_of), _raw(spark, folder), read_table(spark, folder, "area_stats_sink"), as_of)
    root = target or run_dir(spark, "occupancy-reset")
    reset.write.mode("overwrite").parquet(f"{root}/record")
    record = spark.read.parquet(f"{root}/record")
    record.select("area_id", "current_visitors").write.mode("overwrite").parquet(f"{root}/occupancy")
    return record


def entry_forecast_job(spark: SparkSession, folder: str, cutoff: str = CUTOFF, target: str | None = None) -> DataFrame:
    """Expected entries per area and hour of the week after ``cutoff``.

    The table goes to ``target``, by default a new folder, as ``forecast``. ``errors`` beside it compares the forecast, as
    far as its week has passed, with a plain repeat of the week before.
    """
    counted = events(spark, folder, "event_time", "area_id", "action")
    root = target or run_dir(spark, "entry-forecast")
    forecast_entries(counted, cutoff).write.mode("overwrite").parquet(f"{root}/forecast")
    forecast = spark.read.parquet(f"{root}/forecast")
    forecast_errors(forecast, counted).write.mode("overwrite").parquet(f"{root}/errors")
    return forecast

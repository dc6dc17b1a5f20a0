"""Occupancy per area and park, now, at an instant, and over time.

Occupancy counts events, not people: +1 for an exact ``in``, -1 for anything
else, summed over all events with no daily reset.  The displayed value is the
total floored at zero; the floor applies to the total, never to each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdflow.functions.columns import floored, signed_delta
from crowdflow.operators.sequence import TARGET_ROWS, running_totals

# No area has more events in a second than this for long.
MOST_READS = 500


def occupancy(events: DataFrame, clamp: bool = True) -> DataFrame:
    """``area_id, current_visitors`` per area (NULL area its own group).

    Works on streams too (``update`` output mode).  The partial aggregate runs
    before the shuffle, so a hot area costs no more than a quiet one.
    """
    net = events.groupBy("area_id").agg(F.sum(signed_delta("action")).cast("bigint").alias("_net"))
    value = floored("_net") if clamp else F.col("_net")
    return net.select("area_id", value.alias("current_visitors"))


def occupancy_as_of(events: DataFrame, as_of) -> DataFrame:
    """Occupancy from the events strictly before ``as_of`` (a timestamp or its text)."""
    cutoff = F.lit(as_of).cast("timestamp")
    return occupancy(events.where(F.col("event_time") < cutoff))


def park_occupancy(occ: DataFrame) -> DataFrame:
    """Sum of the floored per-area counts of non-NULL areas, and how many areas."""
    known = occ.where(F.col("area_id").isNotNull())
    return known.agg(
        F.coalesce(F.sum("current_visitors"), F.lit(0)).cast("bigint").alias("total_visitors"),
        F.count(F.lit(1)).cast("bigint").alias("areas_counted"),
    )


def park_alert(park: DataFrame, park_limit: int = 150) -> DataFrame:
    """Flags the park total strictly above a park-wide limit."""
    return park.select(
        "total_visitors",
        F.lit(park_limit).cast("bigint").alias("park_limit"),
        (F.col("total_visitors") > F.lit(park_limit)).alias("over_limit"),
    )


def window_nets(events: DataFrame, size: str) -> DataFrame:
    """Net change per (area, tumbling window): the non-cumulative step of occupancy."""
    return (events.groupBy("area_id", F.window("event_time", size).alias("_w"))
            .agg(F.sum(signed_delta("action")).cast("bigint").alias("net_flow"))
            .select("area_id", F.col("_w.end").alias("window_end"), "net_flow"))


def ending_between(windows: DataFrame, since=None, until=None) -> DataFrame:
    """The windows that end after ``since`` and no later than ``until``; None leaves a side open."""
    if since is not None:
        windows = windows.where(F.col("window_end") > F.lit(since).cast("timestamp"))
    if until is not None:
        windows = windows.where(F.col("window_end") <= F.lit(until).cast("timestamp"))
    return windows


def occupancy_trend(events: DataFrame, size: str = "1 hour", since=None, until=None) -> DataFrame:
    """Floored cumulative occupancy at the end of each window in which an area had events.

    Aggregating to windows first leaves one row per active (area, window), so
    the running sum is over a table whose size is bounded by the time span.
    The optional time-range cut is applied after the running total.
    """
    nets = window_nets(events.where(F.col("area_id").isNotNull()), size)
    w = Window.partitionBy("area_id").orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    trend = nets.select("area_id", "window_end", floored(F.sum("net_flow").over(w)).alias("current_visitors"))
    return ending_between(trend, since, until)


def trend_panel(events: DataFrame, since: str, until: str) -> DataFrame:
    """Floored occupancy per area at the end of every minute in ``[since, until)``, minutes without events included.

    An area's line begins with the minute of its first event, or with the range if it had earlier ones. Those come in as
    one opening total, so a minute's value doesn't depend on the range. Both bounds are whole UTC minutes.
    """
    start, end, minute = F.lit(since).cast("timestamp"), F.lit(until).cast("timestamp"), F.expr("INTERVAL 1 MINUTE")
    known = events.where(F.col("area_id").isNotNull() & (F.col("event_time") < end))
    slot = F.greatest(F.date_trunc("minute", "event_time") + minute, start)
    nets = known.groupBy("area_id", slot.alias("window_end")).agg(F.sum(signed_delta("action")).alias("net"))
    # One row for each area and minute of the range, so a plain window orders them.
    lines = nets.groupBy("area_id").agg(F.min("window_end").alias("first")).select(
        "area_id", F.explode(F.sequence("first", end, minute)).alias("window_end"), F.lit(0).cast("bigint").alias("net"))
    upto = Window.partitionBy("area_id").orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    filled = nets.union(lines).groupBy("area_id", "window_end").agg(F.sum("net").alias("net"))
    panel = filled.select("area_id", "window_end", floored(F.sum("net").over(upto)).alias("current_visitors"))
    return ending_between(panel, since=since)


def park_occupancy_trend(events: DataFrame, size: str = "1 hour", since=None, until=None) -> DataFrame:
    """Park total at the end of each window with any event: sum of floored area totals.

    Each area contributes its latest floored total, also in windows where it
    had no events.  The park series is the running sum of the per-window
    changes of those floored totals, so no (area x window) grid is built.
    """
    trend = occupancy_trend(events, size)
    per_area = Window.partitionBy("area_id").orderBy("window_end")
    change = trend.select(
        "window_end",
        (F.col("current_visitors") - F.coalesce(F.lag("current_visitors").over(per_area), F.lit(0))).alias("_d"),
    )
    steps = change.groupBy("window_end").agg(F.sum("_d").alias("_d"))
    # One row for each window of the time span, so a plain window orders them.
    total = F.sum("_d").over(Window.orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0))
    return ending_between(steps.select("window_end", total.cast("bigint").alias("total_visitors")), since, until)


def time_range(target_rows: int | None = None) -> Column:
    """The number of the span of time that an event lies in, so short that no area has ``target_rows`` events in one."""
    return F.floor(F.unix_seconds("event_time") / F.lit(max(1, (target_rows or TARGET_ROWS) // MOST_READS)))


def running_occupancy(events: DataFrame, target_rows: int | None = None, copies: bool = False) -> DataFrame:
    """Adds ``n``, the floored occupancy of the event's area right after it, and
    ``n_before``, the value just before it, per non-NULL area in (event_time, seq) order.

    With ``copies``, events may come more than once and count once.
    """
    known = events.where(F.col("area_id").isNotNull()).withColumn("_delta", signed_delta("action"))
    run = running_totals(known, ["area_id"], ["event_time", "seq"], {"_s": "_delta"}, ranges=time_range(target_rows), copies=copies)
    return (run.withColumn("n", floored("_s"))
            .withColumn("n_before", floored(F.col("_s") - F.col("_delta")))
            .drop("_s", "_delta"))


def peak_occupancy_daily(events: DataFrame, target_rows: int = TARGET_ROWS, copies: bool = False) -> DataFrame:
    """Highest floored occupancy per area and UTC day, and the first time it was reached."""
    run = running_occupancy(events, target_rows, copies)
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("event_time").alias("t"), F.col("seq").alias("s")))
    return (run.groupBy("area_id", F.to_date("event_time").alias("visit_date"))
            .agg(best.alias("_b"))
            .select("area_id", "visit_date", (-F.col("_b.neg")).cast("bigint").alias("peak_visitors"),
                    F.col("_b.t").alias("peak_time")))

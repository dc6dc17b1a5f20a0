"""Entries and exits per area and window.

Windows are tumbling, ``[start, end)`` and aligned to the epoch in UTC, and
are labelled by their end.  Only an exact ``in`` or ``out`` is counted, but any
event opens its window, so an unknown action still makes a 0/0 row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdflow.functions.columns import is_entry, is_exit, signed_delta


def in_out_counts() -> list:
    """Conditional counts of exact entries and exact exits, in one pass."""
    return [
        F.count_if(is_entry("action")).cast("bigint").alias("in_count"),
        F.count_if(is_exit("action")).cast("bigint").alias("out_count"),
    ]


def traffic(events: DataFrame, size: str = "1 minute") -> DataFrame:
    """``area_id, window_end, in_count, out_count`` per area and window; streams in append mode."""
    return (events.groupBy("area_id", F.window("event_time", size).alias("_w"))
            .agg(*in_out_counts())
            .select("area_id", F.col("_w.end").alias("window_end"), "in_count", "out_count"))


def net_flow(events: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Entries minus every other event per area and window; not cumulative, not floored."""
    return (events.groupBy("area_id", F.window("event_time", size).alias("_w"))
            .agg(F.sum(signed_delta("action")).cast("bigint").alias("net_flow"))
            .select("area_id", F.col("_w.end").alias("window_end"), "net_flow"))


def park_traffic(events: DataFrame, size: str = "1 minute") -> DataFrame:
    """Entries and exits across all areas per window; a move counts once each way."""
    return (events.groupBy(F.window("event_time", size).alias("_w"))
            .agg(*in_out_counts())
            .select(F.col("_w.end").alias("window_end"), "in_count", "out_count"))


def traffic_daily(events: DataFrame) -> DataFrame:
    """Per area and UTC day: exact entries, exact exits and all other events."""
    other = ~(is_entry("action") | is_exit("action"))
    return (events.groupBy("area_id", F.to_date("event_time").alias("traffic_date"))
            .agg(*in_out_counts(), F.count_if(other).cast("bigint").alias("other_count")))


def peak_entry_minutes(minute_traffic: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` windows with most entries per area and UTC day, ties by earlier window.

    The window is over per-minute rows of one area-day, at most 1,440 rows.
    """
    known = minute_traffic.where(F.col("area_id").isNotNull()).withColumn(
        "traffic_date", F.to_date(F.col("window_end") - F.expr("INTERVAL 1 MINUTE")))
    w = Window.partitionBy("area_id", "traffic_date").orderBy(F.desc("in_count"), F.asc("window_end"))
    return (known.withColumn("minute_rank", F.row_number().over(w))
            .where(F.col("minute_rank") <= k)
            .select("area_id", "traffic_date", F.col("minute_rank").cast("int"),
                    "window_end", "in_count", "out_count"))

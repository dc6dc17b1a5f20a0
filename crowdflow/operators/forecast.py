"""Forecast of entries by area and hour from the rhythm of past weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdflow.functions.columns import is_entry

HOUR = 3_600_000_000
DAY, WEEK = 24, 168


def _entries(events: DataFrame) -> DataFrame:
    return events.where(is_entry("action") & F.col("area_id").isNotNull())


def _hours_from(cutoff: Column, time: str = "event_time") -> Column:
    """Whole hours from ``cutoff``, negative before it."""
    return F.floor((F.unix_micros(time) - F.unix_micros(cutoff)) / F.lit(HOUR))


def forecast_entries(events: DataFrame, cutoff: str, hours: int = WEEK, weeks: int = 8) -> DataFrame:
    """``(area_id, hour_start, expected_entries)`` for each of the ``hours`` after ``cutoff`` and every area entered before it.

    Expected are the area's mean entries in the same hour of the week over up to ``weeks`` whole weeks before the cutoff,
    which a single odd week moves less than a repeat of the last one; with less than a week of history, in the same hour
    of the day. Only events before the cutoff are read.
    """
    end = F.lit(cutoff).cast("timestamp")
    past = _entries(events.where(F.col("event_time") < end)).select("area_id", _hours_from(end).alias("hour"))
    counts = past.groupBy("area_id", "hour").agg(F.count("*").alias("n"))
    history = -(counts.agg(F.min("hour")).first()[0] or 0)
    cycle = WEEK if history >= WEEK else DAY
    cycles = max(1, min(history // cycle, weeks * WEEK // cycle))
    # Hours are counted back from the cutoff, so the slot of a past hour is that of the coming one.
    slots = counts.where(F.col("hour") >= -cycle * cycles).groupBy("area_id", F.pmod("hour", F.lit(cycle)).alias("slot")).agg(
        (F.sum("n") / F.lit(cycles)).alias("mean"))
    coming = counts.select("area_id").distinct().select("area_id", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("ahead"))
    placed = coming.withColumn("slot", F.pmod("ahead", F.lit(cycle)).cast("bigint")).join(slots, ["area_id", "slot"], "left")
    start = F.timestamp_micros(F.unix_micros(end) + F.col("ahead").cast("bigint") * HOUR)
    return placed.select("area_id", start.alias("hour_start"), F.coalesce("mean", F.lit(0.0)).alias("expected_entries"))


def forecast_errors(forecast: DataFrame, events: DataFrame) -> DataFrame:
    """One row: ``squared_error`` of a forecast once its hours have passed, and ``repeat_error`` of repeating the week before."""
    hour = F.date_trunc("hour", "event_time")
    counts = _entries(events).groupBy("area_id", hour.alias("hour_start")).agg(F.count("*").alias("n"))
    week_later = counts.select("area_id", (F.col("hour_start") + F.expr(f"INTERVAL {WEEK} HOURS")).alias("hour_start"),
                               F.col("n").alias("repeated"))
    both = forecast.join(counts, ["area_id", "hour_start"], "left").join(week_later, ["area_id", "hour_start"], "left")
    actual, repeated = F.coalesce("n", F.lit(0)), F.coalesce("repeated", F.lit(0))
    return both.agg(F.sum(F.pow(F.col("expected_entries") - actual, F.lit(2))).alias("squared_error"),
                    F.sum(F.pow(repeated - actual, F.lit(2))).alias("repeat_error"))

"""People rather than reads: who is inside, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdflow.functions.columns import is_entry


def people_inside(events: DataFrame, as_of: str) -> DataFrame:
    """``(user_id, area_id, entered_at)`` of every visitor still inside at ``as_of``, with the area last entered.

    A visitor's last event of the day before ``as_of`` decides. At equal times an entry comes after an exit, since a move
    often has one time for both; then the larger ``seq`` is later. Copies of an event change nothing.
    """
    end = F.lit(as_of).cast("timestamp")
    today = events.where(F.col("user_id").isNotNull() & (F.col("event_time") >= F.date_trunc("day", end)) & (F.col("event_time") < end))
    entry = is_entry("action")
    last = today.groupBy("user_id").agg(F.max_by(
        F.struct("area_id", "event_time", entry.alias("inside")), F.struct("event_time", entry.alias("entry"), "seq")).alias("last"))
    return last.where("last.inside").select("user_id", "last.area_id", F.col("last.event_time").alias("entered_at"))


def reset_occupancy(inside: DataFrame, events: DataFrame, prior: DataFrame, as_of: str) -> DataFrame:
    """``(area_id, current_visitors, previous_visitors)``: each area's count of people ``inside`` beside its ``prior`` count.

    Covers the areas of ``prior`` and those with an event before ``as_of``.
    """
    seen = events.where((F.col("event_time") < F.lit(as_of).cast("timestamp"))).select("area_id")
    areas = seen.union(prior.select("area_id")).where("area_id is not null").distinct()
    counts = inside.groupBy("area_id").agg(F.count("*").alias("n"))
    before = prior.select("area_id", F.col("current_visitors").alias("previous_visitors"))
    return areas.join(counts, "area_id", "left").join(before, "area_id", "left").select(
        "area_id", F.coalesce("n", F.lit(0)).alias("current_visitors"), "previous_visitors")

"""Removal of redelivered copies.

Rows that share ``seq`` are copies of one delivered event and equal in every
column, so removing whole-row duplicates removes exactly the copies.  That is
a hash aggregate on the row with no aggregation buffer, planned with a partial
aggregate before its shuffle, so a group of copies, however large, collapses
map-side instead of landing in one task.  Rows with different ``seq`` are never
merged: a double tap is two events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crowdflow.functions.constants import WATERMARK_DELAY


def dedup_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``seq``, all columns as stored, or ``seq`` plus ``columns``.

    Projecting first is exact because copies agree in every column, and it
    keeps the shuffle to the columns a job reads.
    """
    if columns:
        return events.select(*dict.fromkeys(["seq", *columns])).distinct()
    return events.distinct()


def stream_dedup(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming de-duplication by ``seq`` with state bounded by an event-time watermark."""
    return events.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["seq"])

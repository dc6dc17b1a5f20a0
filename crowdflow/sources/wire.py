"""Encoding of stored events into the wire JSON format, and publishing them.

Replaying history through the live jobs needs the exact message shape the
gates send: a JSON object with keys event_time, area_id, action, user_id in
that order, no white space, and event_time as UTC ``yyyy-MM-ddTHH:mm:ss.SSS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdflow.functions.constants import WIRE_TIME_FORMAT


def encode_events(events: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Adds ``msg_value``, the JSON payload; NULL fields are left out."""
    payload = F.to_json(F.struct(
        F.date_format("event_time", WIRE_TIME_FORMAT).alias("event_time"),
        F.col("area_id"), F.col("action"), F.col("user_id"),
    ))
    return events.select(*[F.col(c) for c in keep], payload.alias("msg_value"))


def publish_events(encoded: DataFrame, target: str, fmt: str = "text", options: dict | None = None) -> None:
    """Publish one unkeyed message per row.

    ``fmt="kafka"`` writes to a topic (pass ``kafka.bootstrap.servers`` and
    ``topic`` in ``options``); ``fmt="text"`` writes one JSON line per message
    into the folder ``target``, which the file-based stream readers consume.
    Messages are appended, as on a topic; nothing already in ``target`` is removed.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        (encoded.select(F.lit(None).cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value"))
         .write.format("kafka").options(**opts).save())
    elif fmt == "text":
        encoded.select("msg_value").write.mode("append").options(**opts).text(target)
    else:
        (encoded.select(F.col("msg_value").cast("binary").alias("msg_value"))
         .write.mode("append").format(fmt).options(**opts).save(target))

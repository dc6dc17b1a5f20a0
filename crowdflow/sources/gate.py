"""Decoding of raw gate messages into typed events.

A payload decodes when it is a JSON object whose ``event_time`` is absent,
null, or ``yyyy-MM-ddTHH:mm:ss.SSS`` with an optional trailing ``Z`` (UTC).
Fields bind by exact name; extra fields, order, white space and ``\\u`` escapes
do not matter.  Anything else is a corrupt record: the four fields are NULL and
the payload text is kept for inspection and replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crowdflow.functions.constants import WIRE_TIME_FORMAT
from crowdflow.schemas import WIRE_EVENT

_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z?$"
_OBJECT_START = r"^\s*\{"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is computed once a row; a plain one is computed again for every column and filter that uses it."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def _parse(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Adds ``_event``, the four fields of a decodable payload, NULL for any other."""
    text = F.col(value_col).cast("string")
    # The parser stops at the end of the first object. As the first of two array elements the text must end there.
    framed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"user_id":"end"}]')), ArrayType(WIRE_EVENT), _STRICT_JSON)
    parsed = F.get("_framed", F.lit(0))
    alone = (F.size("_framed") == 2) & (F.get("_framed", F.lit(1))["user_id"] == "end")
    ts_text = parsed["event_time"]
    ts = F.try_to_timestamp(F.regexp_replace(ts_text, "Z$", ""), F.lit(WIRE_TIME_FORMAT))
    ts_ok = ts_text.isNull() | (F.regexp_like(ts_text, F.lit(_TIME_TEXT)) & F.col("_time").isNotNull())
    decodable = (
        text.isNotNull()
        & F.regexp_like(text, F.lit(_OBJECT_START))
        & parsed.isNotNull()
        & F.coalesce(alone, F.lit(False))
        & F.coalesce(ts_ok, F.lit(False))
    )
    fields = F.struct(F.col("_time").alias("event_time"), *[parsed[c].alias(c) for c in ("area_id", "action", "user_id")])
    timed = _computed(_computed(messages, "_framed", framed), "_time", ts)
    return _computed(timed, "_event", F.when(decodable, fields)).drop("_framed", "_time")


def decode_messages(messages: DataFrame, value_col: str = "msg_value",
                    keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """One row per message: kept columns, the four event fields and ``corrupt_record``.

    A NULL payload gives all five NULL; an undecodable one gives NULL fields and
    the payload text in ``corrupt_record``.
    """
    text = F.col(value_col).cast("string")
    return _parse(messages, value_col).select(
        *[F.col(c) for c in keep], "_event.*", F.when(F.col("_event").isNull(), text).alias("corrupt_record"))


def good_events(messages: DataFrame, keep: tuple[str, ...] = ("msg_partition", "msg_offset", "broker_time")) -> DataFrame:
    """Decoded messages that are events, with the kept message columns."""
    decoded = decode_messages(messages, keep=keep)
    return decoded.where(F.col("event_time").isNotNull()).drop("corrupt_record")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot become events, with their raw payload as text.

    That is a NULL payload, an undecodable one, or one that decodes with a NULL
    event time.  A message with a valid event time never appears here.
    """
    return _parse(messages).where(F.col("_event.event_time").isNull()).select(
        "msg_partition", "msg_offset", "broker_time", F.col("msg_value").cast("string").alias("raw_value")
    )


def decode_strict(messages: DataFrame) -> DataFrame:
    """Fail-fast decoding: the job stops on the first message that is not decodable.

    The check is a filter, so it runs whichever columns are read, a plain count included.
    """
    decoded = decode_messages(messages)
    failure = F.raise_error(F.concat(
        F.lit("undecodable gate message at partition "), F.col("msg_partition").cast("string"),
        F.lit(" offset "), F.col("msg_offset").cast("string"),
    ))
    checked = F.when(F.col("corrupt_record").isNotNull(), failure.cast("boolean")).otherwise(F.lit(True))
    return decoded.where(checked).drop("corrupt_record")


def with_arrival_seq(events: DataFrame) -> DataFrame:
    """Adds ``seq``: unique per message and increasing with offset within a partition.

    The partition number occupies the high bits and the offset the low 40 bits,
    so the value needs no shuffle or global sort to compute.
    """
    return events.withColumn(
        "seq",
        F.shiftleft(F.col("msg_partition").cast("bigint"), 40) + F.col("msg_offset"),
    )

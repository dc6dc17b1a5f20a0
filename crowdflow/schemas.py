"""Declared schemas of every input and result table.

Schemas are fixed and never inferred; timestamps are UTC with millisecond
precision, stored as Spark ``TIMESTAMP``.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT = StructType([
    StructField("seq", LongType()),
    StructField("event_time", TimestampType()),
    StructField("area_id", StringType()),
    StructField("action", StringType()),
    StructField("user_id", StringType()),
])

GATE_MESSAGE = StructType([
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("broker_time", TimestampType()),
    StructField("msg_key", BinaryType()),
    StructField("msg_value", BinaryType()),
])

# The JSON payload of a gate message; event_time is validated as text first.
WIRE_EVENT = StructType([
    StructField("event_time", StringType()),
    StructField("area_id", StringType()),
    StructField("action", StringType()),
    StructField("user_id", StringType()),
])

THRESHOLDS = StructType([
    StructField("area_id", StringType()),
    StructField("comfort_threshold", IntegerType()),
    StructField("warning_threshold", IntegerType()),
    StructField("alert_threshold", IntegerType()),
])

OCCUPANCY = StructType([
    StructField("area_id", StringType()),
    StructField("current_visitors", LongType()),
])

TRAFFIC = StructType([
    StructField("area_id", StringType()),
    StructField("window_end", TimestampType()),
    StructField("in_count", LongType()),
    StructField("out_count", LongType()),
])

ALERTS = StructType([
    StructField("area_id", StringType()),
    StructField("last_alert_time", TimestampType()),
    StructField("current_visitors", LongType()),
    StructField("alert_level", StringType()),
    StructField("alert_message", StringType()),
])

STAYS = StructType([
    StructField("user_id", StringType()),
    StructField("area_id", StringType()),
    StructField("entry_time", TimestampType()),
    StructField("exit_time", TimestampType()),
    StructField("duration_minutes", LongType()),
])

ROUTES = StructType([
    StructField("user_id", StringType()),
    StructField("from_area", StringType()),
    StructField("to_area", StringType()),
    StructField("route_time", TimestampType()),
    StructField("travel_time_minutes", LongType()),
])

ALERT_LOG = StructType([
    StructField("alert_time", TimestampType()),
    StructField("area_id", StringType()),
    StructField("current_visitors", LongType()),
    StructField("alert_level", StringType()),
    StructField("alert_message", StringType()),
])

SATURATION = StructType([
    StructField("area_id", StringType()),
    StructField("current_visitors", LongType()),
    StructField("capacity", IntegerType()),
    StructField("saturation_pct", DoubleType()),
    StructField("band", StringType()),
    StructField("above_comfort", BooleanType()),
])

TABLE_SCHEMAS = {
    "visitor_events": EVENT,
    "gate_messages": GATE_MESSAGE,
    "area_thresholds": THRESHOLDS,
    "area_stats_sink": OCCUPANCY,
    "traffic_sink": TRAFFIC,
    "alert_sink": ALERTS,
}

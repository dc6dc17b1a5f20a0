"""Batch readers of the stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdflow.schemas import TABLE_SCHEMAS
from crowdflow.session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table ``<folder>/<name>.parquet`` with its fixed schema."""
    use_utc(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed gate events: seq, event_time, area_id, action, user_id."""
    return read_table(spark, folder, "visitor_events")


def read_gate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bus messages: partition, offset, broker time, key and JSON value."""
    return read_table(spark, folder, "gate_messages")


def read_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Per-area comfort, warning and alert limits."""
    return read_table(spark, folder, "area_thresholds")

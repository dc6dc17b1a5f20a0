"""The per-area limits table in the operational database, read over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_thresholds_jdbc(spark: SparkSession, url: str, table: str = "area_thresholds",
                         properties: dict | None = None) -> DataFrame:
    """Read ``area_id`` and the three limits; connection settings come from the caller."""
    df = spark.read.jdbc(url=url, table=table, properties=dict(properties or {}))
    return df.select(
        F.col("area_id").cast("string"),
        F.col("comfort_threshold").cast("int"),
        F.col("warning_threshold").cast("int"),
        F.col("alert_threshold").cast("int"),
    )

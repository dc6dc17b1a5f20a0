"""Streaming readers: the gate message topic and replayed event folders.

The production source is a Kafka topic.  Offline, the same jobs read a folder
of Parquet files with the gate message schema, or of typed events, one file
per delivery, so replays and tests run through identical code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdflow.schemas import EVENT, GATE_MESSAGE
from crowdflow.session import use_utc


def _file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None,
                 glob: str | None) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def read_event_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                      glob: str | None = None) -> DataFrame:
    """Typed events arriving as Parquet files in ``folder``."""
    return _file_stream(spark, folder, EVENT, files_per_trigger, glob)


def read_gate_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                     glob: str | None = None) -> DataFrame:
    """Gate messages arriving as Parquet files with the message schema."""
    return _file_stream(spark, folder, GATE_MESSAGE, files_per_trigger, glob)


def read_kafka_gate_stream(spark: SparkSession, servers: str, topic: str,
                           starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """Gate messages from a Kafka topic, in the same columns as the stored table."""
    use_utc(spark)
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .options(**dict(options or {}))
           .load())
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )

"""Streaming jobs run to the end of their input, returning the table they leave.

Live deployments start the same jobs with a processing-time trigger on a Kafka
source (``crowdflow.sources.streams.read_kafka_gate_stream``).  Here each
function drains a folder of Parquet deliveries with ``availableNow`` and reads
the result table back.  Checkpoints and outputs go to a new folder per run
inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdflow import schemas
from crowdflow.sinks.logs import KeyedTable, read_log
from crowdflow.session import run_dir
from crowdflow.sources import gate
from crowdflow.sources.streams import read_event_stream, read_gate_stream
from crowdflow.sources.tables import read_table, read_thresholds, table_path
from crowdflow.streaming import jobs

DRAIN = {"availableNow": True}


def drain(*started: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` and surface their failures."""
    for q in started:
        q.awaitTermination()
        q.stop()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def _events(spark, source: str, glob: str | None, per_trigger: int | None):
    return read_event_stream(spark, source, per_trigger, glob)


def _messages(spark, source: str, glob: str | None, per_trigger: int | None):
    return read_gate_stream(spark, source, per_trigger, glob)



# --- typed event streams -----------------------------------------------------------------

def event_scan(spark: SparkSession, source: str, glob: str | None = None, per_trigger: int | None = None) -> DataFrame:
    """Decode a message stream as it arrives; returns every decoded message once."""
    out = run_dir(spark, "event-scan")
    decoded = gate.decode_messages(_messages(spark, source, glob, per_trigger))
    drain(jobs.start_append(decoded, f"{out}/decoded", f"{out}/checkpoint", DRAIN, "event_scan"))
    return read_log(spark, f"{out}/decoded")


def event_dedup(spark: SparkSession, source: str, glob: str | None = None, per_trigger: int | None = None) -> DataFrame:
    """Drop redelivered copies from an event stream, state bounded by the watermark."""
    out = run_dir(spark, "event-dedup")
    deduped = jobs.stream_dedup(_events(spark, source, glob, per_trigger))
    drain(jobs.start_append(deduped, f"{out}/events", f"{out}/checkpoint", DRAIN, "event_dedup"))
    return read_log(spark, f"{out}/events", schemas.EVENT)


def occupancy(spark: SparkSession, source: str, glob: str | None = None, per_trigger: int | None = None,
              park: bool = False) -> DataFrame:
    """Floored occupancy per area kept current from an event stream (or the park total)."""
    out = run_dir(spark, "occupancy")
    table = KeyedTable(f"{out}/occupancy", ["area_id"], ["area_id", "current_visitors"])
    park_table = KeyedTable(f"{out}/park", ["scope"], ["scope", "total_visitors", "areas_counted"]) if park else None
    drain(jobs.start_occupancy(_events(spark, source, glob, per_trigger), table, f"{out}/checkpoint", DRAIN,
                               park=park_table))
    if park:
        return park_table.read(spark).drop("scope")
    return table.read(spark)


def alerts(spark: SparkSession, source: str, folder: str, glob: str | None = None,
           per_trigger: int | None = None) -> DataFrame:
    """Current alert table kept current from an event stream, cleared areas deleted."""
    out = run_dir(spark, "alerts")
    table = KeyedTable(f"{out}/alerts", ["area_id"], [f.name for f in schemas.ALERTS.fields])
    drain(jobs.start_alerts(_events(spark, source, glob, per_trigger), read_thresholds(spark, folder), table,
                            f"{out}/checkpoint", DRAIN))
    return table.read(spark)


def traffic(spark: SparkSession, source: str, glob: str | None = None, per_trigger: int | None = None) -> DataFrame:
    """Per-minute traffic from an event stream, each window written once it closes."""
    out = run_dir(spark, "traffic")
    drain(jobs.start_traffic(_events(spark, source, glob, per_trigger), f"{out}/traffic", f"{out}/checkpoint", DRAIN))
    return read_log(spark, f"{out}/traffic", schemas.TRAFFIC)


def late_data(spark: SparkSession, source: str, glob: str | None = None, per_trigger: int | None = None) -> DataFrame:
    """Events that the per-minute traffic count left out as late, one row for each."""
    out = run_dir(spark, "late-data")
    drain(jobs.start_traffic(_events(spark, source, glob, per_trigger), f"{out}/traffic", f"{out}/checkpoint", DRAIN))
    return read_log(spark, jobs.late_path(f"{out}/traffic"), schemas.EVENT)


def stays(spark: SparkSession, source: str, glob: str | None = None, per_trigger: int | None = None,
          out: str | None = None) -> DataFrame:
    """Stays found in an event stream, including pairs spanning micro-batches."""
    out = out or run_dir(spark, "stays")
    drain(jobs.start_stays(_events(spark, source, glob, per_trigger), f"{out}/stays", f"{out}/checkpoint", DRAIN))
    return read_log(spark, f"{out}/stays", schemas.STAYS)


def routes(spark: SparkSession, source: str, glob: str | None = None, per_trigger: int | None = None,
           out: str | None = None) -> DataFrame:
    """Moves found in an event stream, including pairs spanning micro-batches."""
    out = out or run_dir(spark, "routes")
    drain(jobs.start_routes(_events(spark, source, glob, per_trigger), f"{out}/routes", f"{out}/checkpoint", DRAIN))
    return read_log(spark, f"{out}/routes", schemas.ROUTES)


def alert_log(spark: SparkSession, source: str, folder: str, glob: str | None = None,
              per_trigger: int | None = None) -> DataFrame:
    """Alert history appended from an event stream as levels rise or change."""
    out = run_dir(spark, "alert-log")
    drain(jobs.start_alert_log(_events(spark, source, glob, per_trigger), read_thresholds(spark, folder),
                               f"{out}/alert_log", f"{out}/checkpoint", DRAIN))
    return read_log(spark, f"{out}/alert_log", schemas.ALERT_LOG)


# --- gate message jobs -----------------------------------------------------------------

def ingest(spark: SparkSession, source: str, glob: str | None = None, per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed events and quarantine after ingesting the message stream."""
    out = run_dir(spark, "ingest")
    drain(jobs.start_ingest(_messages(spark, source, glob, per_trigger), f"{out}/events", f"{out}/quarantine",
                            f"{out}/checkpoint", DRAIN))
    return read_log(spark, f"{out}/events"), read_log(spark, f"{out}/quarantine")


def _quarantine(spark, source, glob, per_trigger, out):
    return jobs.start_quarantine(_messages(spark, source, glob, per_trigger), f"{out}/quarantine",
                                 f"{out}/checkpoint-quarantine", DRAIN)


def occupancy_job(spark: SparkSession, source: str, folder: str, glob: str | None = None,
                  per_trigger: int | None = None) -> DataFrame:
    """Occupancy table kept current from gate messages, seeded with its prior contents."""
    out = run_dir(spark, "occupancy-job")
    table = KeyedTable(f"{out}/area_stats", ["area_id"], ["area_id", "current_visitors"])
    table.seed(read_table(spark, folder, "area_stats_sink"))
    events = jobs.gate_events(_messages(spark, source, glob, per_trigger))
    drain(jobs.start_occupancy(events, table, f"{out}/checkpoint", DRAIN, dedup=False),
          _quarantine(spark, source, glob, per_trigger, out))
    return table.read(spark)


def alert_job(spark: SparkSession, source: str, folder: str, glob: str | None = None,
              per_trigger: int | None = None) -> DataFrame:
    """Alert table kept current from gate messages, seeded with its prior contents."""
    out = run_dir(spark, "alert-job")
    table = KeyedTable(f"{out}/alerts", ["area_id"], [f.name for f in schemas.ALERTS.fields])
    table.seed(read_table(spark, folder, "alert_sink"))
    events = jobs.gate_events(_messages(spark, source, glob, per_trigger))
    drain(jobs.start_alerts(events, read_thresholds(spark, folder), table, f"{out}/checkpoint", DRAIN, dedup=False),
          _quarantine(spark, source, glob, per_trigger, out))
    return table.read(spark)


def traffic_job(spark: SparkSession, source: str, folder: str, glob: str | None = None,
                per_trigger: int | None = None) -> DataFrame:
    """Traffic table upserted from gate messages, seeded with its prior contents."""
    out = run_dir(spark, "traffic-job")
    table = KeyedTable(f"{out}/traffic", ["area_id", "window_end"], [f.name for f in schemas.TRAFFIC.fields])
    table.seed(read_table(spark, folder, "traffic_sink"))
    events = jobs.gate_events(_messages(spark, source, glob, per_trigger))
    drain(jobs.start_traffic(events, f"{out}/traffic_log", f"{out}/checkpoint", DRAIN, dedup=False, table=table),
          _quarantine(spark, source, glob, per_trigger, out))
    return table.read(spark)


def stay_job(spark: SparkSession, source: str, glob: str | None = None, per_trigger: int | None = None) -> DataFrame:
    """Stays log appended from gate messages."""
    out = run_dir(spark, "stay-job")
    events = jobs.gate_events(_messages(spark, source, glob, per_trigger))
    drain(jobs.start_stays(events, f"{out}/stays", f"{out}/checkpoint", DRAIN, order=jobs.GATE_ORDER),
          _quarantine(spark, source, glob, per_trigger, out))
    return read_log(spark, f"{out}/stays", schemas.STAYS)


def route_job(spark: SparkSession, source: str, glob: str | None = None, per_trigger: int | None = None) -> DataFrame:
    """Moves log appended from gate messages."""
    out = run_dir(spark, "route-job")
    events = jobs.gate_events(_messages(spark, source, glob, per_trigger))
    drain(jobs.start_routes(events, f"{out}/routes", f"{out}/checkpoint", DRAIN, order=jobs.GATE_ORDER),
          _quarantine(spark, source, glob, per_trigger, out))
    return read_log(spark, f"{out}/routes", schemas.ROUTES)


# --- (spark, folder) forms over the stored tables, delivered as one batch ---------------

def _stored(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where to stream a stored table from: its folder of part files, or the file of its name beside others."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(folder, name), None) if status.isDirectory() else (folder, f"{name}.parquet")


def _with_tables(job, spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Run a job that also reads small tables of ``folder``."""
    source, glob = _stored(spark, folder, name)
    return job(spark, source, folder, glob)


def stream_event_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored gate messages decoded through the streaming path."""
    return event_scan(spark, *_stored(spark, folder, "gate_messages"))


def stream_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The stored events de-duplicated through the streaming path."""
    return event_dedup(spark, *_stored(spark, folder, "visitor_events"))


def stream_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy over the stored events through the streaming path."""
    return occupancy(spark, *_stored(spark, folder, "visitor_events"))


def stream_park_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Park total over the stored events through the streaming path."""
    return occupancy(spark, *_stored(spark, folder, "visitor_events"), park=True)


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts over the stored events through the streaming path."""
    return _with_tables(alerts, spark, folder, "visitor_events")


def event_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events with seq from the stored gate messages through the ingest job."""
    events, _ = ingest(spark, *_stored(spark, folder, "gate_messages"))
    return events


def occupancy_job_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The occupancy job over the stored gate messages and prior table."""
    return _with_tables(occupancy_job, spark, folder, "gate_messages")


def alert_job_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The alert job over the stored gate messages and prior table."""
    return _with_tables(alert_job, spark, folder, "gate_messages")

"""Streaming jobs.  Each ``start_*`` function takes a streaming DataFrame and
output locations and returns the started ``StreamingQuery``.

Results go through ``foreachBatch`` into exactly-once tables (see
``crowdflow.sinks.logs``), so a batch re-delivered after a restart from the
checkpoint changes nothing.  ``trigger`` is passed to ``DataStreamWriter.trigger``,
for example ``{"processingTime": "10 seconds"}`` live or ``{"availableNow": True}``
to drain a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdflow.functions.constants import LATE_AFTER
from crowdflow.operators import alerts as al
from crowdflow.operators import occupancy as oc
from crowdflow.operators import patterns as pt
from crowdflow.operators import thresholds as th
from crowdflow.operators.dedup import stream_dedup
from crowdflow.sinks.logs import KeyedTable, write_batch
from crowdflow.sources import gate
from crowdflow.streaming.alert_log import released_changes
from crowdflow.streaming.pairs import released_pairs
from crowdflow.streaming.totals import changed_occupancy, unseen_events
from crowdflow.streaming.windows import closed_windows

LIVE = {"processingTime": "10 seconds"}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB (off the JVM heap, spilled to local disk and
    checkpointed incrementally) unless the session already chose a provider.
    """
    current = spark.conf.get(STATE_STORE, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)


def _start(df: DataFrame, mode: str, sink, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    use_rocksdb_state(df.sparkSession)
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).queryName(name))
    return writer.trigger(**(trigger or LIVE)).start()


# --- jobs over typed events ------------------------------------------------------------

def _state(checkpoint: str) -> str:
    """Where a job keeps what it counted so far, beside its checkpoint."""
    return checkpoint.rstrip("/") + "_state"


def start_occupancy(events: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None,
                    park: KeyedTable | None = None, dedup: bool = True) -> StreamingQuery:
    """Floored occupancy per area, upserted after every micro-batch for the areas it changed.

    Copies by ``seq`` count once, however late they come. With ``park``, the park total is recomputed from the stored
    area table in the same batch.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(changed_occupancy(batch, batch_id, _state(checkpoint), dedup), batch_id)
        if park is not None:
            total = oc.park_occupancy(table.read(batch.sparkSession)).withColumn("scope", F.lit("park"))
            park.upsert(total, batch_id)

    return _start(events, "append", sink, checkpoint, trigger, "occupancy")


def start_traffic(events: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None,
                  size: str = "1 minute", delay: str = LATE_AFTER, dedup: bool = True,
                  table: KeyedTable | None = None) -> StreamingQuery:
    """Entries and exits per area and window, each window written once it closes.

    Events more than ``delay`` behind are not counted but appended to the log ``<log_path>_late``, so none is lost
    unnoticed. Copies by ``seq`` count once.  Closed windows are appended to ``log_path`` or, with
    ``table``, upserted into it by (area_id, window_end). Open windows lie beside the checkpoint.
    """
    carried, late = checkpoint.rstrip("/") + "_windows", late_path(log_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        events = unseen_events(batch, batch_id, _state(checkpoint)) if dedup else batch
        closed = closed_windows(events, batch_id, carried, late, size, delay)
        if table is not None:
            table.upsert(closed.where(F.col("area_id").isNotNull()), batch_id)
        else:
            write_batch(closed, log_path, batch_id)

    return _start(events, "append", sink, checkpoint, trigger, "traffic")


def late_path(log_path: str) -> str:
    """Where the traffic job lists the late events of the log at ``log_path``."""
    return log_path.rstrip("/") + "_late"


def start_alerts(events: DataFrame, thresholds: DataFrame, table: KeyedTable, checkpoint: str,
                 trigger: dict | None = None, dedup: bool = True, clock=None) -> StreamingQuery:
    """Current alert per area; an area that is no longer crowded has its row deleted.

    Every area the batch changed is sent to the sink, crowded or not, because a
    filter before an update sink would leave stale alerts behind.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = changed_occupancy(batch, batch_id, _state(checkpoint), dedup)
        table.upsert(al.alert_changes(th.join_thresholds(changed, thresholds), clock), batch_id, delete_col="_delete")

    return _start(events, "append", sink, checkpoint, trigger, "alerts")


def start_stays(events: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None,
                order: list[str] | None = None) -> StreamingQuery:
    """Stays appended to a log: exact ``in`` then exact ``out`` per (user, area), across batches.

    Events of a visitor that agree in ``order`` are copies and count once.
    """
    return _start_pairs(events, pt.stay_rule(), log_path, checkpoint, trigger, order, "stays")


def start_routes(events: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None,
                 order: list[str] | None = None) -> StreamingQuery:
    """Moves appended to a log: exact ``out`` then the same user's exact ``in`` elsewhere, across batches."""
    return _start_pairs(events, pt.route_rule(), log_path, checkpoint, trigger, order, "routes")


def _start_pairs(events, rule: dict, log_path: str, checkpoint: str, trigger, order, name: str) -> StreamingQuery:
    carried = checkpoint.rstrip("/") + "_pairs"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(released_pairs(batch, batch_id, carried, LATE_AFTER, order_by=order or pt.ORDER, **rule), log_path, batch_id)

    return _start(events, "append", sink, checkpoint, trigger, name)


def start_append(rows: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None,
                 name: str = "append") -> StreamingQuery:
    """Append a stream's rows to an exactly-once log."""
    return _start(rows, "append", lambda b, i: write_batch(b, log_path, i), checkpoint, trigger, name)


def start_alert_log(events: DataFrame, thresholds: DataFrame, log_path: str, checkpoint: str,
                    trigger: dict | None = None, delay: str = LATE_AFTER) -> StreamingQuery:
    """Alert history rows appended as each area's level rises or changes."""
    carried = checkpoint.rstrip("/") + "_events"

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_events(batch, batch_id, _state(checkpoint))
        write_batch(released_changes(fresh, batch_id, thresholds, carried, delay), log_path, batch_id)

    return _start(events, "append", sink, checkpoint, trigger, "alert_log")


# --- jobs over raw gate messages -------------------------------------------------------

# Orders gate messages of equal event time.
GATE_ORDER = ["event_time", "broker_time", "msg_partition", "msg_offset"]


def gate_events(messages: DataFrame) -> DataFrame:
    """Good messages as events, with an arrival ``seq`` from partition and offset."""
    return gate.with_arrival_seq(gate.good_events(messages))


def start_quarantine(messages: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Bad messages with partition, offset, broker time and raw payload, for replay."""
    return start_append(gate.quarantine(messages), log_path, checkpoint, trigger, "quarantine")


def start_ingest(messages: DataFrame, events_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Typed events with an ordering column, and quarantined messages, from one stream.

    Both outputs are written from the same micro-batch, which is decoded once.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        decoded = gate.decode_messages(batch, keep=("msg_partition", "msg_offset", "broker_time", "msg_value"))
        decoded = decoded.persist()
        ok = decoded.where(F.col("event_time").isNotNull())
        write_batch(gate.with_arrival_seq(ok).select(
            "msg_partition", "msg_offset", "seq", "event_time", "area_id", "action", "user_id"),
            events_path, batch_id)
        bad = decoded.where(F.col("event_time").isNull())
        write_batch(bad.select("msg_partition", "msg_offset", "broker_time",
                               F.col("msg_value").cast("string").alias("raw_value")), quarantine_path, batch_id)
        decoded.unpersist()

    return _start(messages, "append", sink, checkpoint, trigger, "ingest")

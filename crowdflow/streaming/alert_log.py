"""Alert history on a stream, computed batch by batch with the operators of the batch history.

An event is released once only late ones could still come before it. Each micro-batch stores the events it released
and those still waiting; the next one starts from them, with a single opening row for the total of each area. So a
busy area is ordered by Spark's windows, split into ranges where it is hot, and each level change is logged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdflow.functions.columns import floored, signed_delta
from crowdflow.operators.alerts import level_changes
from crowdflow.operators.sequence import running_totals
from crowdflow.operators.thresholds import join_thresholds
from crowdflow.sinks.logs import read_batch, write_batch
from crowdflow.streaming.windows import split_late

ROW = ["area_id", "event_time", "seq", "delta", "opening"]
START = "TIMESTAMP '0001-01-01 00:00:00'"


def released_changes(batch: DataFrame, batch_id: int, thresholds: DataFrame, carried: str, delay: str) -> DataFrame:
    """Alert rows for the events that this batch releases; ``carried`` is the folder of released and waiting events.

    Events more than ``delay`` behind the newest of earlier batches are left out. Levels follow the limits in
    ``thresholds`` at the time of the batch. A batch that is delivered again gives the same rows.
    """
    spark = batch.sparkSession
    before = read_batch(spark, carried, batch_id - 1)
    batch = batch.persist()
    newest, on_time, _ = split_late(batch, before, delay)
    rows = on_time.select("area_id", "event_time", "seq", signed_delta("action").cast("bigint").alias("delta"),
                          F.lit(False).alias("opening"))
    if before is not None:
        totals = before.where("released").groupBy("area_id").agg(F.sum("delta").alias("delta"))
        opening = totals.select("area_id", F.expr(START).alias("event_time"), F.lit(0).cast("bigint").alias("seq"),
                                "delta", F.lit(True).alias("opening"))
        rows = rows.unionByName(before.where("not released").select(*ROW)).unionByName(opening)
    # A row without an area keeps the newest time.
    blank = newest.select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ROW], "newest")
    state = rows.where("area_id is not null").join(F.broadcast(newest)).unionByName(blank).withColumn(
        "released", F.coalesce(F.col("event_time") < F.col("newest") - F.expr(f"INTERVAL {delay}"), F.lit(False)))
    write_batch(state, carried, batch_id)
    batch.unpersist()
    released = read_batch(spark, carried, batch_id).where("released").select(*ROW)
    run = running_totals(released, ["area_id"], ["event_time", "seq"], {"total": "delta"}).where("not opening")
    run = run.withColumns({"n": floored("total"), "n_before": floored(F.col("total") - F.col("delta"))})
    return level_changes(join_thresholds(run, thresholds))

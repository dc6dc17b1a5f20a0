"""Traffic windows counted batch by batch, with late rows split off.

Spark drops rows behind a watermark without returning them. Here each micro-batch decides once, with the newest
event time of the batches before it, which rows are late: those are written out, and all others are counted. So
every event is either counted or listed, never both. Windows that may still grow are carried to the next batch as
one small row for each area and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdflow.operators.traffic import traffic
from crowdflow.sinks.logs import read_batch, write_batch

COUNTS = ["area_id", "window_end", "in_count", "out_count"]


def split_late(batch: DataFrame, before: DataFrame | None, delay: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The newest event time so far (one row), the rows of ``batch`` in time, and its late rows.

    ``before`` is what the batch before left, with the ``newest`` time up to then; None if there was none.
    """
    newest = batch.agg(F.max("event_time").alias("newest"))
    if before is None:
        return newest, batch, batch.limit(0)
    earlier = before.agg(F.max("newest").alias("newest"))
    marked = batch.join(F.broadcast(earlier))  # one row
    late = F.coalesce(F.col("event_time") < F.col("newest") - F.expr(f"INTERVAL {delay}"), F.lit(False))
    return (newest.union(earlier).agg(F.max("newest").alias("newest")), marked.where(~late).select(*batch.columns),
            marked.where(late).select(*batch.columns))


def closed_windows(batch: DataFrame, batch_id: int, carried: str, late: str, size: str, delay: str) -> DataFrame:
    """The windows that close with this batch, whose late rows are appended to the log ``late``.

    A row is late if its event time is more than ``delay`` behind the newest of all earlier batches; a window closes
    once only late rows could still fall into it. ``carried`` is the folder of open windows. A batch that is
    delivered again gives the same rows, since it starts from what the batch before it left.
    """
    spark = batch.sparkSession
    before = read_batch(spark, carried, batch_id - 1)
    batch = batch.persist()
    newest, on_time, tardy = split_late(batch, before, delay)
    write_batch(tardy, late, batch_id)
    counts = traffic(on_time, size)
    if before is not None:
        counts = counts.unionByName(before.where("not closed and window_end is not null").select(*COUNTS))
        counts = counts.groupBy("area_id", "window_end").agg(
            F.sum("in_count").alias("in_count"), F.sum("out_count").alias("out_count"))
    # A row without a window keeps the newest time even where a batch leaves none.
    blank = newest.select(*[F.lit(None).cast(counts.schema[c].dataType).alias(c) for c in COUNTS], "newest")
    state = counts.join(F.broadcast(newest)).unionByName(blank).withColumn(
        "closed", F.coalesce(F.col("window_end") <= F.col("newest") - F.expr(f"INTERVAL {delay}"), F.lit(False)))
    write_batch(state, carried, batch_id)
    batch.unpersist()
    return read_batch(spark, carried, batch_id).where("closed").select(*COUNTS)

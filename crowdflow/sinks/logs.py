"""Exactly-once result tables written from ``foreachBatch``.

Each attempt at a micro-batch writes into its own folder ``_batch=<id>/_try=<n>``, which counts once Spark has put
its ``_SUCCESS`` marker there. A batch re-delivered after a restart is skipped if an attempt is complete, and written
again beside the unfinished one if not; readers see complete attempts only, and nothing written is removed. Two
table shapes are built on that:

* an append log (stays, moves, quarantined messages): all batches together;
* a keyed table (occupancy, alerts, traffic): each batch holds absolute rows
  for the keys it touched, optionally with a delete flag, and the current
  table is the latest row per key.  Every so many batches the whole table is
  written as a snapshot; from the moment its ``_SUCCESS`` marker is there,
  readers take it with the newer batches only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
TRY = "_try"
SEED_BATCH = -1
MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _matches(spark: SparkSession, pattern: str) -> list:
    """Paths that match a pattern, in any store that Spark can write to."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [f.getPath() for f in found]


def _batch_ids(spark: SparkSession, path: str, after: int | None, before: int | None) -> list[int]:
    """Batches begun under ``path``, between two others; their own folders are not listed."""
    ids = [int(p.getName().partition("=")[2]) for p in _matches(spark, f"{path}/{BATCH}=*")]
    return sorted(i for i in ids if (after is None or i > after) and (before is None or i < before))


def _complete(spark: SparkSession, path: str, batch: str = "*") -> list[str]:
    """Folders of complete attempts, one for each batch."""
    folders = sorted(str(p.getParent()) for p in _matches(spark, f"{path.rstrip('/')}/{BATCH}={batch}/{TRY}=*/_SUCCESS"))
    return list({f.rpartition("/")[0]: f for f in reversed(folders)}.values())


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows once; a replay of a completed batch id is skipped."""
    if _complete(df.sparkSession, path, str(batch_id)):
        # The batch must still run to its end: streaming state commits as it is computed.
        df.write.format("noop").mode("overwrite").save()
        return
    df.write.option(MARKER, "true").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}/{TRY}={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of complete batches with their ``_batch``, or None before the first."""
    folders = _complete(spark, path)
    return spark.read.option("basePath", path).parquet(*folders).drop(TRY) if folders else None


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The rows of one complete batch, or None if there is none."""
    folders = _complete(spark, path, str(batch_id))
    return spark.read.parquet(*folders) if folders else None


def read_log(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows appended so far (empty with ``schema`` when nothing was written yet)."""
    rows = read_batches(spark, path)
    if rows is not None:
        return rows.drop(BATCH)
    if schema is None:
        raise FileNotFoundError(f"no complete batch in {path}")
    return spark.createDataFrame([], schema)


class KeyedTable:
    """A table upserted by key from micro-batches: a snapshot and the changes of the batches after it.

    With every ``compact_every``-th batch a new snapshot is written. A stop before it is complete changes nothing, since
    the older snapshot and all batches stay. What lies before the newest snapshot is never read again, so the folder's
    retention rule may remove it.
    """

    def __init__(self, path: str, keys: list[str], columns: list[str], compact_every: int = 100):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}/_snapshots"
        self.keys = list(keys)
        self.columns = list(columns)
        self.compact_every = compact_every

    def seed(self, prior: DataFrame) -> None:
        """Load the table's prior contents as the oldest entry of the log."""
        write_batch(prior.select(*self.columns).withColumn("_delete", F.lit(False)), self.path, SEED_BATCH)

    def upsert(self, rows: DataFrame, batch_id: int, delete_col: str | None = None) -> None:
        """Record absolute rows for the keys in ``rows``; ``delete_col`` marks keys to remove."""
        flag = F.col(delete_col) if delete_col else F.lit(False)
        keyed = rows
        for k in self.keys:
            keyed = keyed.where(F.col(k).isNotNull())
        write_batch(keyed.select(*self.columns, flag.alias("_delete")), self.path, batch_id)
        if batch_id > 0 and batch_id % self.compact_every == 0:
            write_batch(self.read(rows.sparkSession, batch_id + 1).orderBy(*self.keys), self.snapshots, batch_id)

    def replace(self, rows: DataFrame) -> None:
        """Upsert rows as a batch of their own, after all others; for jobs that run now and then, one at a time."""
        self.upsert(rows, max(_batch_ids(rows.sparkSession, self.path, None, None), default=SEED_BATCH) + 1)

    def _log(self, spark: SparkSession, before: int | None) -> DataFrame | None:
        """The newest snapshot and the complete batches after it, with their ``_batch``."""
        last = next((i for i in reversed(_batch_ids(spark, self.snapshots, None, before))
                     if _complete(spark, self.snapshots, str(i))), None)
        newer = _batch_ids(spark, self.path, last, before)
        folders = _complete(spark, self.path, "{%s}" % ",".join(map(str, newer))) if newer else []
        changes = spark.read.option("basePath", self.path).parquet(*folders).drop(TRY) if folders else None
        if last is None:
            return changes
        whole = read_batch(spark, self.snapshots, last).withColumns({"_delete": F.lit(False), BATCH: F.lit(last)})
        return whole if changes is None else whole.unionByName(changes)

    def exists(self, spark: SparkSession, before: int | None = None) -> bool:
        """Whether any batch, or any before the given one, has been written."""
        return bool(_batch_ids(spark, self.path, None, before)) and self._log(spark, before) is not None

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current table, or as it stood before a batch: the newest row per key, without deleted keys."""
        log = self._log(spark, before)
        if log is None:
            raise FileNotFoundError(f"no complete batch in {self.path}")
        # The newest row of each key, found by a partial aggregate before the shuffle.
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*self.columns, "_delete"), BATCH).alias("row"))
        return newest.where(~F.col("row._delete")).select("row.*").select(*self.columns)

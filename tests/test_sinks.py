"""Keyed merges, deletes and replayed micro-batches leave the tables unchanged."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from crowdflow import schemas
from crowdflow.sinks.logs import KeyedTable, read_log, write_batch
from crowdflow.sinks.merge import merge_keyed


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_is_idempotent_and_keeps_untouched_rows(spark):
    stored = spark.createDataFrame([("A", 5), ("B", None), ("C", -3)], schemas.OCCUPANCY)
    fresh = spark.createDataFrame([("A", 7), ("D", 1)], schemas.OCCUPANCY)
    once = merge_keyed(stored, fresh, ["area_id"])
    assert rows(once) == [("A", 7), ("B", None), ("C", -3), ("D", 1)]
    assert rows(merge_keyed(once, fresh, ["area_id"])) == rows(once)


def test_merge_deletes_flagged_keys(spark):
    stored = spark.createDataFrame([("A", 5), ("B", 2)], schemas.OCCUPANCY)
    fresh = spark.createDataFrame([("A", 9, False), ("B", 0, True), ("Z", 0, True)],
                                  "area_id string, current_visitors bigint, _delete boolean")
    assert rows(merge_keyed(stored, fresh, ["area_id"], delete_col="_delete")) == [("A", 9)]


def test_keyed_table_upserts_deletes_and_ignores_replays(spark):
    path = tempfile.mkdtemp(prefix="crowdflow-test-keyed-") + "/t"
    table = KeyedTable(path, ["area_id"], ["area_id", "current_visitors"])
    table.seed(spark.createDataFrame([("A", 1), ("B", 2)], schemas.OCCUPANCY))
    first = spark.createDataFrame([("A", 3, False), ("C", 4, False)], "area_id string, current_visitors bigint, d boolean")
    table.upsert(first, 0, delete_col="d")
    second = spark.createDataFrame([("B", 0, True), (None, 9, False)], "area_id string, current_visitors bigint, d boolean")
    table.upsert(second, 1, delete_col="d")
    expected = [("A", 3), ("C", 4)]
    assert rows(table.read(spark)) == expected
    table.upsert(second, 1, delete_col="d")
    table.upsert(first, 0, delete_col="d")
    assert rows(table.read(spark)) == expected


def test_append_log_skips_a_replayed_batch(spark):
    path = tempfile.mkdtemp(prefix="crowdflow-test-log-") + "/log"
    df = spark.range(3).withColumn("v", F.col("id") * 2)
    write_batch(df, path, 0)
    write_batch(df.limit(1), path, 1)
    write_batch(df.limit(1), path, 1)
    assert read_log(spark, path).count() == 4


def test_a_half_written_batch_is_delivered_again_once(spark):
    path = tempfile.mkdtemp(prefix="crowdflow-test-log-") + "/log"
    df = spark.range(3)
    # What a crash leaves: rows without the marker of a finished write.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/_batch=0/_try=crashed")
    assert read_log(spark, path, df.schema).count() == 0
    write_batch(df, path, 0)
    write_batch(df, path, 0)
    assert rows(read_log(spark, path)) == [(0,), (1,), (2,)]


def test_reads_take_one_snapshot_and_the_newer_batches(spark):
    path = tempfile.mkdtemp(prefix="crowdflow-test-keyed-") + "/t"
    table = KeyedTable(path, ["area_id"], ["area_id", "current_visitors"], compact_every=2)
    row = "area_id string, current_visitors bigint, gone boolean"
    for i in range(6):
        changed = [("A", i, False), (f"B{i}", i, False)] + ([(f"B{i - 1}", 0, True)] if i % 2 else [])
        table.upsert(spark.createDataFrame(changed, row), i, delete_col="gone")
    expected = [("A", 5), ("B1", 1), ("B3", 3), ("B5", 5)]
    assert rows(table.read(spark)) == expected
    parts = {f.partition(path)[2].split("/_try")[0] for f in table.read(spark).inputFiles()}
    assert parts == {"/_snapshots/_batch=4", "/_batch=5"}
    assert rows(table.read(spark, before=4)) == [("A", 3), ("B1", 1), ("B3", 3)]
    # What a stop during compaction leaves: a snapshot without the marker of a finished write.
    spark.createDataFrame([("A", 99)], schemas.OCCUPANCY).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/_snapshots/_batch=5/_try=crashed")
    assert rows(table.read(spark)) == expected


def test_merge_statements_as_text():
    from crowdflow.sinks.jdbc import merge_statements

    merged = merge_statements("t1", "t1_new", ["k", "v"], ["k"], "gone", delete=True)
    assert merged == [
        "DELETE FROM t1 t WHERE EXISTS (SELECT 1 FROM t1_new s WHERE t.k = s.k AND s.gone)",
        "MERGE INTO t1 t USING (SELECT * FROM t1_new WHERE NOT gone) s ON (t.k = s.k) "
        "WHEN MATCHED THEN UPDATE SET v = s.v WHEN NOT MATCHED THEN INSERT (k, v) VALUES (s.k, s.v)",
        "DROP TABLE t1_new"]
    assert merge_statements("t1", "t1_new", ["k", "v"], ["k"], "gone", delete=False, dialect="mysql")[0] == (
        "INSERT INTO t1 (k, v) SELECT k, v FROM t1_new WHERE NOT gone ON DUPLICATE KEY UPDATE v = VALUES(v)")

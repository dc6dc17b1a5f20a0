"""Intermediate results kept as tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crowdflow.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the true size of the
    table, by which it decides whether a later join may broadcast it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

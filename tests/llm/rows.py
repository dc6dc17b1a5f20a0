"""Small tables for the tests. All texts, secrets and chats in these tests are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], langs: list[str | None] | None = None,
              sources: list[str | None] | None = None) -> DataFrame:
    """Documents numbered from 0, with columns whose names the operators also use inside."""
    rows = [(i, t, (langs or [None] * len(texts))[i], (sources or [None] * len(texts))[i], len(t or ""))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "doc_id as id", "1 as fp", "'x' as block", "2 as n")


ODD = [None, "", " \n\t ", "a", "ß é 中文 🙂", "word " * 30_000, "same text twice over here", "same text twice over here"]

"""Prepares documents for training: good ones, once each, without secrets, mixed by source, as token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdflow.llm import bpe, mixing, quality, secret_scan, simhash
from crowdflow.llm.queries import tokenizer_path
from crowdflow.llm.scratch import stored
from crowdflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep; cutoffs are certified on the stored labels."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced."""
    return secret_scan.redact_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, stored in an order that interleaves the sources by weight."""
    return mixing.in_mixed_order(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode_texts(docs, tokenizer_path())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("source mixture", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents. Each stage is written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

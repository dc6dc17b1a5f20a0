"""The operators over a folder of stored tables, each with the columns its reports need."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdflow.llm import bpe, chats, language, mixing, quality, secret_scan, simhash, token_counts, token_files, urls, vectors
from crowdflow.session import run_dir
from crowdflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
END_OF_DOCUMENT = 2
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), name)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is never learned from and marked ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    tagger = language.train_tagger(docs.where(~held_out))
    return language.identify_languages(docs, tagger).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every document in a mixture that weights each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector; one vector of each group is kept."""
    groups = vectors.audited_near_duplicates(read_table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id")).select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall")


def whole_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered chats of the logged conversations, without snapshots of longer ones."""
    return chats.format_chats(read_table(spark, folder, "conversations"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of secrets in every document; the digest covers the known formats only."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != secret_scan.ENTROPY)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secret_scan.FORMATS]
    return found.select("doc_id", *counts, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = bpe.encode_texts(read_table(spark, folder, "documents"), tokenizer_path(), decode=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def url_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``(url, bad)`` of the addresses that were labelled by hand."""
    labels = read_table(spark, folder, "url_labels")
    return labels.where("bad in (0, 1)").select("url", (F.col("bad") == 1).alias("bad"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, with its host, path and the fixed rule that decided."""
    return urls.filter_urls(read_table(spark, folder, "pages"), url_labels(spark, folder), URL_RULES)


def url_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well learned URL rules find the bad pages of each host when they never saw its labels.

    The precision and recall over all hosts are written beside the table, in a new folder.
    """
    root = run_dir(spark, "url-label-quality")
    urls.judge_unseen_hosts(url_labels(spark, folder)).write.parquet(f"{root}/hosts")
    hosts = spark.read.parquet(f"{root}/hosts")
    right = F.sum("flagged_bad")
    hosts.agg((right / F.sum("flagged")).alias("precision"), (right / F.sum("bad_pages")).alias("recall")).write.parquet(f"{root}/total")
    return hosts


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds the context of a small model."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and its group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from files of equal sequences."""
    files = token_files.write_sequences(read_table(spark, folder, "documents"), tokenizer_path(), END_OF_DOCUMENT)
    return token_files.read_documents(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

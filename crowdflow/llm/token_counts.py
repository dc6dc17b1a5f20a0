"""Token counts of texts by looking up the lengths of their pre-tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdflow.llm.bpe import read_vocabulary

FREQUENT = 20_000
TRACKED = 100_000
CACHE = 500_000
LONG = 100
TOGETHER = 256
SPACE = re.compile("[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
CONTROL = re.compile("[\x1c-\x1f]")


def pre_tokens(text: str) -> list[str]:
    """The stretches of a text between white space, where a tokenizer that drops white space always cuts."""
    return SPACE.split(text) if CONTROL.search(text) else text.split()


def frequent_pre_tokens(docs: DataFrame, k: int) -> list[str]:
    """The ``k`` most frequent pre-tokens of all documents, by a mergeable sketch of fixed size: no pre-token is shuffled."""
    words = docs.select(F.explode(F.split("text", "[\\x20\\x09-\\x0D]+")).alias("word")).where("length(word) between 1 and 40")
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {max(k, TRACKED)})").alias("top")).first()["top"]
    return [x["item"] for x in top or []]


def count_tokens(docs: DataFrame, tokenizer: str, frequent: int = FREQUENT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every whole text of ``docs(doc_id, text)``.

    ``tokenizer`` is the path of a tokenizer's JSON file of the kind that drops white space; others raise a
    ValueError. The lengths of the ``frequent`` most frequent pre-tokens are broadcast as one table. Others are encoded where
    they occur and remembered by the worker if short, at most ``CACHE`` at a time, which bounds memory and changes no result.
    A null text counts as empty. Special tokens written out in a text count as the tokenizer takes them.
    """
    from tokenizers import Tokenizer

    vocabulary = read_vocabulary(docs.sparkSession, tokenizer)
    model = Tokenizer.from_str(vocabulary)
    size = {n: len(model.encode(n, add_special_tokens=False).ids) for n in ("a", "b", " a", "a \n b", " ")}
    if size[" "] or size[" a"] != size["a"] or size["a \n b"] != size["a"] + size["b"]:
        raise ValueError(f"{tokenizer} keeps white space, so its counts don't add up over pre-tokens")
    words = frequent_pre_tokens(docs, frequent)
    lengths = dict(zip(words, map(len, model.encode_batch_fast(words, add_special_tokens=False))))
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary, "lengths": lengths})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value  # a worker keeps this object, and what is added to it, from task to task
        if "tokenizer" not in kept:
            model = Tokenizer.from_str(kept["vocabulary"])
            model.no_truncation()
            model.no_padding()
            kept |= {"tokenizer": model, "rare": {}}
        common, rare, model = kept["lengths"], kept["rare"], kept["tokenizer"]
        for batch in batches:
            sizes = []
            for i in range(0, len(batch), TOGETHER):
                texts = [pre_tokens(x or "") for x in batch.column(1).slice(i, TOGETHER).to_pylist()]
                new = [w for w in set().union(*texts) if w not in common and w not in rare]
                if len(rare) + len(new) > CACHE:
                    rare.clear()
                    new = [w for w in set().union(*texts) if w not in common]
                rare.update(zip(new, map(len, model.encode_batch_fast(new, add_special_tokens=False))))
                sizes += [sum([common[w] if w in common else rare[w] for w in words]) for words in texts]
                for w in new:
                    if len(w) > LONG:
                        del rare[w]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")

"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdflow.llm.components import connected_components
from crowdflow.llm.scratch import stored

SEED = 42
BITS = 64
CHUNK = 65_536


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The majority bits of the XXH64 hashes of a UTF-8 text's word shingles, as a signed 64-bit integer.

    A-Z count as a-z. A text shorter than a shingle is one shingle; a text without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, count, CHUNK):
        bits = np.unpackbits(hashes[i:i + CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fp)`` of every whole text; ``fp`` is a 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fp long")


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _ball(bits: range | list[int], radius: int) -> list[int]:
    """All patterns of at most ``radius`` of the given bits."""
    return [sum(1 << b for b in some) for n in range(radius + 1) for some in combinations(bits, n)]


def _variants(fps: DataFrame, keep: int, flips: list[int]) -> DataFrame:
    """Each fingerprint under every key that has its kept bits with one pattern of ``flips`` changed."""
    key: Column = F.col("fp").bitwiseAND(F.lit(_signed(keep))).bitwiseXOR(F.col("flip"))
    return fps.withColumn("flip", F.explode(F.array(*[F.lit(_signed(x)) for x in flips]))).select(
        key.alias("key"), *fps.columns)


def _near_links(fps: DataFrame, half: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``2 * half`` bits.

    Two such fingerprints share a variant. All fingerprints under one variant are within
    ``2 * half`` bits of each other, so linking each to the smallest connects them all.
    """
    variants = _variants(fps.select("fp"), (1 << BITS) - 1, _ball(range(BITS), half))
    first = F.min("fp").over(Window.partitionBy("key"))
    return variants.select("fp", first.alias("a")).where("a < fp").select("a", F.col("fp").alias("b")).distinct()


def _odd_links(fps: DataFrame, bits: int, groups: int) -> DataFrame:
    """Links between groups ``(fp, root)`` whose fingerprints differ in exactly ``bits`` bits, an odd number.

    Blanking one of several groups of bits that holds a difference leaves an even number, which two
    half-radius balls bridge. Only variants shared by different roots are compared.
    """
    half, edges = bits // 2, [BITS * i // groups for i in range(groups + 1)]
    parts = []
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        blank = sum(1 << b for b in range(lo, hi))
        kept = [b for b in range(BITS) if not lo <= b < hi]
        tagged = [x | i << lo for x in _ball(kept, half)]
        parts.append(_variants(fps, ((1 << BITS) - 1) ^ blank, tagged))
    variants = parts[0]
    for part in parts[1:]:
        variants = variants.union(part)
    same = Window.partitionBy("key")
    some = stored(variants.select("key", "fp", "root", F.min("root").over(same).alias("lo"), F.max("root").over(same).alias("hi"))
                  .where("lo < hi").select("key", "fp", "root"), "mixed-fingerprints")
    other = some.select("key", F.col("fp").alias("fp_b"), F.col("root").alias("b"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp_b"))) <= bits
    return (some.withColumnRenamed("root", "a").join(other, "key").where((F.col("a") < F.col("b")) & near)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, blank_groups: int = 3) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``max_bits`` bits.

    Returns ``(doc_id, fp, component_id)`` for every row of ``docs(doc_id, text)``; component_id is the
    smallest doc_id reachable over links, the document's own included. Every fingerprint emits all
    variants within half the radius; fingerprints that meet in a variant are linked after a check.
    Equal fingerprints are one node, so copies cost nothing beyond a partial aggregate, and a null or
    empty text has fingerprint 0 like any other text without words. Rows with a null doc_id join a group
    but never name it unless the whole group has none. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    fps = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = fps.select("fp", F.col("fp").alias("root"))
    if max_bits > 1:
        near = connected_components(_near_links(fps, max_bits // 2))
        roots = stored(roots.drop("root").join(near.withColumnRenamed("id", "fp"), "fp", "left")
                       .select("fp", F.coalesce("component", "fp").alias("root")), "near-roots")
    if max_bits % 2:
        far = connected_components(_odd_links(roots, max_bits, blank_groups))
        roots = roots.join(far.withColumnRenamed("id", "root"), "root", "left").select(
            "fp", F.coalesce("component", "root").alias("root"))
    named = stored(fps.join(roots, "fp"), "fingerprint-groups")
    first = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(first, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id."""
    kept = near_duplicates(docs, shingle, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keep = kept.select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(keep, docs["doc_id"].cast("long").eqNullSafe(F.col("_kept")), "left_semi")

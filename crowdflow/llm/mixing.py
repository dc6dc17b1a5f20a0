"""Interleaving documents of many sources by target weights."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import accumulate, islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdflow.llm.scratch import stored

BLOCK = 64
SLOTS = 1000
PIECE = 1_000_000
SPREAD = 4096


def interleave(weights: list[float], blocks: list[int]) -> Iterator[int]:
    """The source of each block of the mixture, for sources with these weights and numbers of blocks.

    In the ideal mixture all sources flow at once, in proportion to their weights, and those that last share out the
    part of one that ran out. A block is released in the slot in which its source's flow reaches its beginning, and due
    when it reaches its end. Each slot goes to the released block with the earliest deadline. The flow itself keeps all
    deadlines, so this order does too, and no source is ever a whole block ahead of or behind its flow, up to the last
    block. Weights are exact fractions, so nothing adds up over a long mixture.
    """
    exact = [Fraction(repr(w)) for w in weights]  # 0.05 is a twentieth, not the nearest binary number
    scale = lcm(*[w.denominator for w in exact])
    parts = [max(1, int(w * scale)) for w in exact]
    # Sources in the order in which they run out, with the blocks of those gone before and the parts that still flow.
    ends = sorted((i for i, n in enumerate(blocks) if n), key=lambda i: Fraction(blocks[i], parts[i]))
    gone = [0, *accumulate(blocks[i] for i in ends)]
    flowing = [*accumulate((parts[i] for i in reversed(ends)), initial=0)][::-1]
    passed = [0] * len(blocks)

    def slots(i: int, k: int) -> tuple[int, int]:
        """The slots before and after the moment at which ``k`` blocks of source ``i`` have flowed."""
        while blocks[ends[passed[i]]] * parts[i] < k * parts[ends[passed[i]]]:
            passed[i] += 1
        flow = k * flowing[passed[i]]
        return gone[passed[i]] + flow // parts[i], gone[passed[i]] - (-flow // parts[i])

    waiting = [(0, slots(i, 1), i, 1) for i in ends]
    heapify(waiting)
    ready: list[tuple[int, int, int, int]] = []
    for slot in range(gone[-1]):
        while waiting and waiting[0][0] <= slot:
            _, (release, due), i, k = heappop(waiting)
            heappush(ready, (due, i, k, release))
        _, i, k, release = heappop(ready)
        if k < blocks[i]:
            heappush(waiting, (release, slots(i, k + 1), i, k + 1))
        yield i


def block_slots(sizes: DataFrame, slots: int) -> DataFrame:
    """``(number, block, slot)`` for every block of ``sizes(number, source, weight, blocks)``.

    The order is found on the driver, which holds one row for each source and ``PIECE`` slots at a time.
    """
    spark = sizes.sparkSession
    rows = sizes.orderBy("weight", "source").select("number", "weight", "blocks").collect()
    order, done, first, pieces = interleave([r.weight for r in rows], [r.blocks for r in rows]), [0] * len(rows), 0, []
    while True:
        runs: dict[str, list] = {"first": [], "numbers": [], "blocks": []}
        for _ in range(max(1, PIECE // slots)):
            chosen = list(islice(order, slots))
            if not chosen:
                break
            runs["first"].append(first)
            runs["numbers"].append([rows[i].number for i in chosen])
            runs["blocks"].append([])
            for i in chosen:
                runs["blocks"][-1].append(done[i])
                done[i] += 1
            first += len(chosen)
        if pieces and not runs["first"]:
            break
        lists = pa.list_(pa.int64())
        table = pa.table(runs, pa.schema([("first", pa.int64()), ("numbers", lists), ("blocks", lists)]))
        pieces.append(stored(spark.createDataFrame(table), "mixture-slots"))
        if not runs["first"]:
            break
    return reduce(DataFrame.union, pieces).select("first", F.posexplode(F.arrays_zip("numbers", "blocks")).alias("i", "x")).select(
        F.col("x.numbers").alias("number"), F.col("x.blocks").alias("block"), (F.col("first") + F.col("i")).alias("slot"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block: int = BLOCK, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, source, block, position)`` for every document: sort by position to get the mixture.

    ``weights(source, weight)`` gives positive target weights; sources without one, or all if it is None, get the
    square root of their number of documents, which lifts small sources. Documents of a source are dealt
    into blocks of ``block`` at random but repeatably. Each start of the mixture holds every source to within one block
    of its share, at any length; the share of a source that ran out goes to the others by weight. No document is dropped or repeated. Positions are unique but leave gaps.
    A null source is a source of its own. The order of blocks is stored in runs of ``slots``.

    A large source is split by hash into parts that are numbered apart, so no task orders a whole source.
    """
    keyed = docs.select("doc_id", "source", F.xxhash64("doc_id").alias("_order"))
    keyed = stored(keyed.withColumn("_part", F.pmod("_order", F.lit(SPREAD)).cast("int")), "mixture-keys")
    parts = keyed.groupBy("source", "_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.select(F.col("source").alias("_s"), F.col("_part").alias("_p"), "_rows",
                                F.coalesce(before, F.lit(0)).alias("_before")), "mixture-parts")
    sizes = parts.groupBy(F.col("_s").alias("source")).agg(F.sqrt(F.sum("_rows")).alias("weight"),
                                                         F.ceil(F.sum("_rows") / block).alias("blocks"))
    if weights is not None:
        given = weights.groupBy(F.col("source").alias("_s")).agg(F.max("weight").cast("double").alias("_given"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("_s")), "left").select(
            "source", F.coalesce("_given", "weight").alias("weight"), "blocks")
    sizes = stored(sizes.withColumn("number", F.monotonically_increasing_id()), "mixture-weights")
    order = block_slots(sizes, slots)
    parts = parts.join(sizes.select("source", "number"), F.col("_s").eqNullSafe(F.col("source"))).drop("source")

    place = F.row_number().over(Window.partitionBy("source", "_part").orderBy("_order", "doc_id")) - 1
    numbered = keyed.withColumn("_place", place).join(
        parts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
    at = F.col("_before") + F.col("_place")
    numbered = numbered.select("doc_id", "source", "number", F.floor(at / block).alias("block"), (at % block).alias("_in"))
    return numbered.join(order, ["number", "block"]).select(
        "doc_id", "source", "block", (F.col("slot") * block + F.col("_in")).alias("position"))


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """All of ``docs`` with its columns unchanged, in the order of the mixture over all files when written."""
    order = mix_sources(docs, weights).groupBy(F.col("doc_id").alias("id")).agg(F.min("position").alias("position"))
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(order, F.col("row.doc_id").eqNullSafe(F.col("id")))
            .repartitionByRange("position").sortWithinPartitions("position").select("row.*"))

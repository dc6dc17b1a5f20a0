"""Merkle manifest of a dataset: one root digest for all rows, and for each row a proof that it belongs to that root.

Rows are grouped into trees, and the trees' own roots form one more tree. Every node carries the interval of leaf
ranks that it covers. A node's parent is found by containment within buckets as wide as the parent's interval, and
its siblings are what remains of the parent's interval without its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdflow.llm.scratch import stored
from crowdflow.operators.joins import join_null_safe

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# monotonically_increasing_id() holds the partition above this bit and counts its rows below it.
PARTITION_BIT = 33


def digest(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields, each written as its length in bytes, a colon and its value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def proven_root(leaf: Column, proof: Column) -> Column:
    """The root digest that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda below, level: digest(F.concat(level["left"], below, level["right"])))


def _ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``tree`` (ascends with ``group``), ``lo`` (a row's rank in its group, from 0) and ``size`` (the group's rows).

    All rows are sorted in ranges, so a group of any size spreads over many tasks; only the counts of each range and
    group are put in sequence.
    """
    at = F.monotonically_increasing_id()
    placed = stored(rows.orderBy(group, *order).withColumn("at", at), "manifest-order").withColumn(
        "range", F.shiftright("at", PARTITION_BIT))
    counts = placed.groupBy(group, "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(group, "range", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
                           (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    ranked = join_null_safe(placed, shifts, [group, "range"], "inner")
    return ranked.withColumn("lo", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of each level, ``(tree, size, lo, hi, digest)`` and from the second on their ``children``.

    A tree ends at the level where one node covers it all.
    """
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        below = levels[-1].where(F.col("size") > width)
        width *= FANOUT
        child = F.struct("lo", "hi", "digest")
        nodes = below.groupBy("tree", "size", F.floor(F.col("lo") / width).alias("bucket")).agg(
            F.sort_array(F.collect_list(child)).alias("children"))
        levels.append(stored(nodes.select(
            "tree", "size", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            digest(F.array_join(F.col("children.digest"), "")).alias("digest"), "children"), "manifest-level"))
    return levels


def _is_top(level: int) -> Column:
    return F.col("size") <= FANOUT ** level


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first level with what ``tops(tree, proof, ...)`` says of each tree, the proof extended by the tree's own levels."""
    told = [c for c in tops.columns if c not in ("tree", "proof")]
    above = None
    for level in reversed(range(len(levels))):
        nodes = levels[level]
        found = nodes.where(_is_top(level)).join(tops, "tree")
        if above is not None:
            width = FANOUT ** (level + 1)
            parents = above.select(
                F.col("tree").alias("_tree"), F.floor(F.col("lo") / width).alias("_bucket"), F.col("lo").alias("_lo"),
                F.col("hi").alias("_hi"), F.col("children").alias("_children"), F.col("proof").alias("_above"), *told)
            inside = ((F.col("tree") == F.col("_tree")) & (F.floor(F.col("lo") / width) == F.col("_bucket"))
                      & (F.col("lo") >= F.col("_lo")) & (F.col("hi") <= F.col("_hi")))
            left = F.filter("_children", lambda c: c["hi"] <= F.col("lo"))
            right = F.filter("_children", lambda c: c["lo"] >= F.col("hi"))
            siblings = F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))
            lower = nodes.where(~_is_top(level)).join(parents, inside)
            found = found.unionByName(lower.select(
                *nodes.columns, F.concat(F.array(siblings), F.col("_above")).alias("proof"), *told))
        above = found
    return above


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, tree: str = "lang", key: str = "doc_id",
                   keep: Sequence[str] = ()) -> DataFrame:
    """``(key, leaf, subroot, root, proof)`` and the columns in ``keep`` for every row of ``docs``.

    ``leaf`` is the digest of the row's ``fields``. Rows of one ``tree`` value ascend by ``key``; every 8 neighbours
    become one node, until one is left, the ``subroot``. Subroots in order of their tree value become the ``root`` in
    the same way. ``proof`` lists, from the leaf up, the digests left and right of the row's own branch, so
    ``proven_root(leaf, proof) = root`` as long as the row is unchanged.

    Null keys and tree values come first. Rows with equal keys are ordered by their digest. A lone leaf is its own
    subroot, with an empty proof if it is the only row. An empty table gives no rows. Other columns are ignored.
    """
    leaf = leaf_digest(*[F.col(c) for c in fields])
    # The last column only parts equal rows, so that a row repeated very often still spreads over many ranges.
    rows = stored(docs.select(F.col(tree).alias("name"), F.struct(F.col(key), *keep).alias("kept"), F.col(key).alias("key"),
                              leaf.alias("digest"), F.monotonically_increasing_id().alias("row")), "manifest-leaves")
    leaves = _ranked(rows, "name", ["key", "digest", "row"]).select(
        "tree", "size", "lo", (F.col("lo") + 1).alias("hi"), "digest", "kept")
    levels = _levels(stored(leaves, "manifest-ranks"))

    subroots = [nodes.where(_is_top(i)).select("tree", "digest") for i, nodes in enumerate(levels)]
    united = subroots[0]
    for more in subroots[1:]:
        united = united.union(more)
    ranked = _ranked(united.select(F.lit(0).alias("all"), F.col("tree").alias("of"), "digest"), "all", ["of"])
    upper = _levels(stored(ranked.select("tree", "size", "lo", (F.col("lo") + 1).alias("hi"), "digest", "of"), "manifest-subroots"))
    step = "array<struct<left:string,right:string>>"
    root = upper[-1].select("tree", F.array().cast(step).alias("proof"), F.col("digest").alias("root"))
    tops = _with_proofs(upper, root).select(F.col("of").alias("tree"), "proof", "root", F.col("digest").alias("subroot"))
    return _with_proofs(levels, tops).select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")

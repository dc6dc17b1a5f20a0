"""Connected components of a graph given as pairs of ids, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdflow.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges(a, b)``; component is the smallest id reachable.

    Each round draws a new random order of the nodes, maps every node to the first of its neighbours and itself, and
    redraws the edges between the images. This keeps each component connected while it shrinks by a constant factor,
    chains in order of their ids included. A node with very many neighbours costs one partial aggregate and one
    joinable key, never a gathered list. Edges with a null end are ignored; an empty input gives an empty result.
    """
    a, b = F.col("a"), F.col("b")
    left = stored(edges.select(a.cast("long"), b.cast("long")).where(a.isNotNull() & b.isNotNull()).distinct(), "edges")
    maps = []
    while not left.isEmpty():
        order = F.xxhash64("b", F.lit(len(maps)))
        both = left.union(left.select(b.alias("a"), a.alias("b"))).withColumn("order", order)
        first = both.groupBy("a").agg(F.min_by("b", "order").alias("b"), F.min("order").alias("order"))
        step = stored(first.select("a", F.when(F.xxhash64("a", F.lit(len(maps))) < F.col("order"), a).otherwise(b).alias("to")),
                      "component-step")
        maps.append(step)
        moved = (left.join(step.select("a", F.col("to").alias("to_a")), "a")
                 .join(step.select(a.alias("b"), F.col("to").alias("to_b")), "b"))
        left = stored(moved.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"),
                                                         F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
    if not maps:
        return left.select(a.alias("id"), b.alias("component"))
    roots = maps.pop()
    while maps:
        later = roots.select(a.alias("to"), F.col("to").alias("root"))
        roots = maps.pop().join(later, "to", "left").select("a", F.coalesce("root", "to").alias("to"))
    found = stored(roots, "components")
    smallest = found.groupBy("to").agg(F.min("a").alias("component"))
    return found.join(smallest, "to").select(a.alias("id"), "component")

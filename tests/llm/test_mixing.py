"""Every start of a mixture holds every source to within one block of its weight, and no document is lost."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

from crowdflow.llm.mixing import in_mixed_order, interleave, mix_sources
from tests.llm.rows import documents


def test_no_source_is_a_block_ahead_or_behind(spark):
    sources = ["a"] * 900 + ["b"] * 500 + [None] * 300 + ["d"] * 100
    weights = {"a": 0.5, "b": 0.3, None: 0.15, "d": 0.05}
    given = spark.createDataFrame(list(weights.items()), "source string, weight double")
    rows = mix_sources(documents(spark, ["x"] * 1800, sources=sources), given, block=4, slots=100).orderBy("position").collect()
    assert sorted(r.doc_id for r in rows) == list(range(1800))
    assert len({r.position for r in rows}) == 1800
    seen: Counter = Counter()
    for n, r in enumerate(rows, 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - n * w) < 4 + 4 for s, w in weights.items())  # a block, and the one being filled
        if n % 4 == 0:
            assert all(abs(seen[s] / 4 - n / 4 * w) < 1 for s, w in weights.items())
        if seen["a"] == 900 or seen["b"] == 500 or seen[None] == 300 or seen["d"] == 100:
            break
    assert n > 1400


def test_shares_stay_exact_in_long_mixtures_of_many_sources(spark):
    sizes = {"large": 4000} | {f"small {i}": 420 for i in range(19)} | {f"tiny {i}": 1 for i in range(100)}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    given = {s: n ** 0.5 if n > 1 else 0.0001 for s, n in sizes.items()}
    weights = spark.createDataFrame(list(given.items()), "source string, weight double")
    rows = mix_sources(documents(spark, ["x"] * len(sources), sources=sources), weights, block=1, slots=100).orderBy("position").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(sources)))
    total, seen = sum(given.values()), Counter()
    for n, r in enumerate(rows[:9000], 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - n * given[s] / total) < 1 for s in given)


def test_order_keeps_rows_and_columns(spark):
    docs = documents(spark, ["x", None, "", "y"], sources=["a", None, "a", "b"])
    assert in_mixed_order(docs).columns == docs.columns
    assert in_mixed_order(docs).exceptAll(docs).count() == 0
    assert in_mixed_order(docs).count() == 4
    assert mix_sources(docs.where("false")).count() == 0


def flowed(weights: list[Fraction], blocks: list[int], slots: int) -> list[Fraction]:
    """How much of each source has flowed after so many slots, if all that last flow by weight."""
    left, rest = [Fraction(n) for n in blocks], Fraction(slots)
    while rest > 0:
        live = [i for i, n in enumerate(left) if n]
        speed = {i: weights[i] / sum(weights[j] for j in live) for i in live}
        step = min([rest, *(left[i] / speed[i] for i in live)])
        left = [n - step * speed.get(i, 0) for i, n in enumerate(left)]
        rest -= step
    return [n - x for n, x in zip(blocks, left)]


def test_sources_stay_within_a_block_after_others_end():
    rng = random.Random(1)
    for _ in range(40):
        weights = [rng.choice([0.05, 0.1, 1.0, 3.0, 0.7]) for _ in range(rng.randint(1, 6))]
        blocks, seen = [rng.randint(0, 20) for _ in weights], Counter()
        for slot, i in enumerate(interleave(weights, blocks), 1):
            seen[i] += 1
            ideal = flowed([Fraction(repr(w)) for w in weights], blocks, slot)
            assert all(abs(seen[j] - x) < 1 for j, x in enumerate(ideal))
        assert [seen[i] for i in range(len(blocks))] == blocks


def test_columns_named_like_those_used_inside(spark):
    docs = documents(spark, ["x", "y"], sources=["a", "b"]).selectExpr("*", "7 as position", "'k' as row", "1 as _id")
    assert in_mixed_order(docs).columns == docs.columns and in_mixed_order(docs).exceptAll(docs).count() == 0

"""Fingerprints and groups equal a plain computation; chains and copies keep all their links."""

from __future__ import annotations

import random

import pytest
import xxhash

from crowdflow.llm.components import connected_components
from crowdflow.llm.simhash import _near_links, _odd_links, drop_near_duplicates, fingerprint, near_duplicates
from tests.llm.rows import ODD, documents


def plain_fingerprint(text: str, k: int) -> int:
    words = [w for w in __import__("re").split("[\x20\x09-\x0D]+", text) if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    parts = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(numbers: list[int], bits: int) -> dict[int, int]:
    root = {n: n for n in numbers}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a in numbers:
        for b in numbers:
            if bin((a ^ b) % (1 << 64)).count("1") <= bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in numbers}


def test_fingerprints_follow_their_definition():
    for text in ["", "One", "one TWO", "É é A b c d", *["x y z " * 5, "a\x0bb\x0cc d e f g"]]:
        assert fingerprint(text.encode(), 3) % (1 << 64) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("bits", [1, 2, 3, 4])
def test_links_connect_what_lies_within_the_distance(spark, bits):
    rng = random.Random(bits)
    seeds = [rng.getrandbits(63) for _ in range(12)]
    near = [s ^ sum({1 << rng.randrange(63) for _ in range(rng.randint(1, 5))}) for s in seeds for _ in range(8)]
    numbers = sorted({*seeds, *near, 0, 7, 63})
    fps = spark.createDataFrame([(n, n) for n in numbers], "fp long, root long")
    links = _near_links(fps, bits // 2) if bits > 1 else fps.select("fp", "root").where("false").toDF("a", "b")
    found = {r.id: r.component for r in connected_components(links).collect()}
    if bits % 2:
        rooted = spark.createDataFrame([(n, found.get(n, n)) for n in numbers], "fp long, root long")
        more = {r.id: r.component for r in connected_components(_odd_links(rooted, bits, 3)).collect()}
        found = {n: more.get(found.get(n, n), found.get(n, n)) for n in numbers}
    assert {n: found.get(n, n) for n in numbers} == groups(numbers, bits)


def test_odd_documents_and_copies(spark):
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, ODD)).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}
    docs = documents(spark, ODD)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6]
    assert near_duplicates(documents(spark, ODD).where("false")).count() == 0


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5000, 5000), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert {found[i] for i in range(301)} == {0} and {found[1000 + i] for i in range(200)} == {1000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

"""Manifests equal a plain computation of the same trees, and proofs tell changed rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from crowdflow.llm.manifest import FIELDS, build_manifest, leaf_digest, proven_root
from tests.llm.rows import ODD, documents


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for each leaf, the digests left and right of its branch on every level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 8 * 8
            proofs[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        nodes = [h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], proofs


def plain_manifest(rows: list) -> dict:
    trees = {}
    for r in sorted(rows, key=lambda r: (r.lang is not None, (r.lang or "").encode(), r.doc_id)):
        fields = [None if r[c] is None else str(r[c]) for c in FIELDS]
        trees.setdefault(r.lang, []).append((r.doc_id, h("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))))
    grown = [(members, plain_tree([leaf for _, leaf in members])) for members in trees.values()]
    root, upper = plain_tree([subroot for _, (subroot, _) in grown])
    return {doc: (leaf, subroot, root, proof + above) for (members, (subroot, proofs)), above in zip(grown, upper)
            for (doc, leaf), proof in zip(members, proofs)}


@pytest.mark.parametrize("sizes", [{"en": 70, None: 9, "é": 1, "z": 8}, {f"l{i:02}": 1 for i in range(10)}, {"en": 1}, {"en": 9}])
def test_manifest_equals_a_plain_computation(spark, sizes):
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    texts = [f"text {i} É" if i % 5 else None for i in range(len(langs))]
    docs = documents(spark, texts, langs).selectExpr("*", "'x' as lo", "'y' as tree", "1 as digest").repartition(5, "text")
    found = {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in build_manifest(docs).collect()}
    assert found == plain_manifest(docs.collect())


def test_changed_rows_do_not_fit_their_proof(spark):
    docs = documents(spark, [f"Text {i}" for i in range(30)], ["en", "de", None] * 10)
    received = F.when(F.col("doc_id") == 4, F.lit("text 4")).otherwise(F.col("text"))
    docs = docs.withColumn("received", leaf_digest(*[F.col(c) for c in FIELDS[:-1]], received))
    found = build_manifest(docs, keep=["received"]).withColumn("now", proven_root(F.col("received"), F.col("proof")))
    assert [r.doc_id for r in found.where("now <> root").collect()] == [4]


def test_odd_and_repeated_rows(spark):
    docs = documents(spark, ODD)
    twice = docs.union(docs).union(docs.selectExpr("cast(null as long) as doc_id", *docs.columns[1:]))
    found = build_manifest(twice)
    assert found.count() == 3 * len(ODD)
    assert found.where(proven_root(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert found.select("root").distinct().count() == 1
    assert build_manifest(docs.where("false")).count() == 0

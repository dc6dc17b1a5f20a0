"""Reports over stored tables equal plain computations, and the pipeline removes planted junk. All texts are made up."""

from __future__ import annotations

import random
from array import array
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from crowdflow.llm import queries
from crowdflow.sources.tables import table_path
from tests.llm.rows import ODD, documents
from tests.llm.test_simhash import groups, plain_fingerprint

KEY = "AKIA" + "Q7ZX" * 4  # made up
TEXTS = [*ODD, f"Password: 'hunter22' and {KEY} here", "a1" * 12 + " token=abcdef", "one more text " * 900]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    documents(spark, TEXTS, ["en", "fr"] * 5 + ["en"]).write.parquet(table_path(root, "documents"))
    return root


def test_token_reports(spark, folder):
    library = Tokenizer.from_file(queries.tokenizer_path().removeprefix("file://"))
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    found = {r.doc_id: tuple(r)[1:] for r in queries.token_ids(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()}
    assert found == {i: (len(x), sha256(array("I", x).tobytes()).hexdigest(),
                         sha256(library.decode(x, skip_special_tokens=False).encode()).hexdigest()) for i, x in enumerate(ids)}
    limits = {r.doc_id: r.over_limit for r in queries.token_totals(spark, folder).collect()}
    assert limits == {i: len(x) > 2048 for i, x in enumerate(ids)} and set(limits.values()) == {True, False}


def test_secret_report_lists_known_formats_in_its_digest(spark, folder):
    found = {r.doc_id: r for r in queries.secret_spans(spark, folder).collect()}
    n = len(ODD)
    spans = {n: f"assign:0:19,access:25:{25 + len(KEY)}", n + 1: "hex:0:24,assign:25:37"}
    for i in range(len(TEXTS)):
        assert found[i].base_sha256 == sha256(spans.get(i, "").encode()).hexdigest()
    assert (found[n].n_assign, found[n].n_access, found[n].n_hex) == (1, 1, 0)


def test_fingerprints_and_groups(spark, folder):
    plain = [plain_fingerprint(t or "", 3) for t in TEXTS]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_groups(spark, folder).collect()}
    roots = groups(sorted(set(plain)), 3)
    assert found == {i: (f"{p:016x}", min(j for j, q in enumerate(plain) if roots[q] == roots[p])) for i, p in enumerate(plain)}


def test_a_fifth_of_the_documents_is_held_out(spark, folder):
    found = {r.doc_id: (r.held_out, r.lang_pred) for r in queries.language_id(spark, folder).collect()}
    assert {i: h for i, (h, _) in found.items()} == {i: crc32(str(i).encode()) % 5 == 0 for i in range(len(TEXTS))}
    assert found[0][1] == found[1][1] == "und"


def test_pipeline_removes_junk_copies_and_secrets(spark, tmp_path):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(900)]
    good = [" ".join(rng.sample(words, 60)) for _ in range(120)]
    good[5] += " password: hunter22hunter"
    texts = good + [good[3], good[4] + " " + words[0]] + ["too short", "same words again and again " * 9, None]
    docs = documents(spark, texts, ["en"] * len(texts), [f"s{i % 3}" for i in range(len(texts))])
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(table_path(str(tmp_path), "documents"))
    spark.createDataFrame([(i, 1, 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(table_path(str(tmp_path), "labels"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    near = {121} if plain_fingerprint(good[4], 3) ^ plain_fingerprint(texts[121], 3) else set()
    assert set(range(120)) <= set(rows) <= set(range(120)) | near
    library = Tokenizer.from_file(queries.tokenizer_path().removeprefix("file://"))
    assert array("I", bytes(rows[0].ids)).tolist() == library.encode(good[0], add_special_tokens=False).ids
    assert "hunter" not in library.decode(array("I", bytes(rows[5].ids)).tolist())
    assert all(r.n_tokens * 4 == len(r.ids) for r in rows.values())

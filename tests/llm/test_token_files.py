"""Token files give back every document, in order, and single sequences by position."""

from __future__ import annotations

from array import array
from zlib import crc32

import pyarrow as pa
from tokenizers import Tokenizer

from crowdflow.llm.queries import END_OF_DOCUMENT, token_sequences, tokenizer_path
from crowdflow.llm.token_files import ROWS, open_sequences, read_documents, sequence, write_sequences
from crowdflow.sources.tables import table_path
from tests.llm.rows import ODD, documents


def library_ids(texts: list[str | None]) -> list[list[int]]:
    library = Tokenizer.from_file(tokenizer_path().removeprefix("file://"))
    return [library.encode(t or "", add_special_tokens=False).ids + [END_OF_DOCUMENT] for t in texts]


def test_documents_come_back_in_order(spark):
    texts = ODD + [f"document {i} " * (i % 7) for i in range(300)]
    right, start = library_ids(texts), 0
    docs = documents(spark, texts).selectExpr("*", "'x' as path", "1 as part").repartition(6)
    files = write_sequences(docs, tokenizer_path(), END_OF_DOCUMENT, length=16)
    found = {r.doc_id: (r.start, array("I", bytes(r.ids)).tolist()) for r in read_documents(files).collect()}
    for i, ids in enumerate(right):
        assert found[i] == (start, ids)
        start += len(ids)
    assert len(found) == len(texts)


def test_sequences_are_read_by_position_without_copies(spark):
    texts = [f"word {i}" for i in range(2000)]
    files = write_sequences(documents(spark, texts).coalesce(1), tokenizer_path(), END_OF_DOCUMENT, length=8)
    stream = [i for ids in library_ids(texts) for i in ids]
    for row in files.orderBy("part").collect():
        file = open_sequences(row.path)
        assert row.n_sequences > ROWS or files.count() > 1
        for number in (0, row.n_sequences // 2, row.n_sequences - 1):
            before = pa.total_allocated_bytes()
            ids, mask = sequence(file, number)
            assert pa.total_allocated_bytes() == before and len(ids) == len(mask) == 8
            assert ids.filter(mask).to_pylist() == stream[number * 8:min(number * 8 + 8, row.n_tokens)]
        stream = stream[row.n_tokens:]
    assert not stream


def test_repeated_null_and_missing_rows(spark):
    docs = documents(spark, ["a b", None])
    rows = docs.union(docs).union(docs.selectExpr("cast(null as long) as doc_id", *docs.columns[1:]))
    found = read_documents(write_sequences(rows, tokenizer_path(), END_OF_DOCUMENT)).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 0, 0, 1, 1]
    assert read_documents(write_sequences(docs.where("false"), tokenizer_path(), END_OF_DOCUMENT)).count() == 0


def test_report_equals_the_library(spark, tmp_path):
    documents(spark, ODD).write.parquet(table_path(str(tmp_path), "documents"))
    right = library_ids(ODD)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_sequences(spark, str(tmp_path)).collect()}
    assert found == {i: (sum(map(len, right[:i])), len(ids), crc32(array("I", ids).tobytes())) for i, ids in enumerate(right)}

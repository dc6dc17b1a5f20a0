"""Token sequences of equal length in Arrow files, to be read by position without copying.

The ids of all documents follow one another in ascending order of their ids, cut into sequences of equal length. A file
holds record batches of ``ROWS`` sequences with the columns

* ``ids``: a fixed-size list of token ids, of 16 bits each if the vocabulary allows it, else of 32;
* ``mask``: a fixed-size list of as many bits, set for tokens and clear for padding;
* ``ended``: the documents whose last token lies in the sequence, with the place after that token.

Only the last sequence of a file is padded. A table of the files that completed tasks wrote goes with them, so files
of lost tasks are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdflow.llm.bpe import Encoder, read_vocabulary
from crowdflow.llm.scratch import stored
from crowdflow.session import run_dir

LENGTH = 2048
ROWS = 64
FILES = "part int, path string, n_tokens long, n_sequences long"


class SequenceWriter:
    """Cuts documents' token ids into sequences and writes them to one file, holding one record batch in memory."""

    def __init__(self, path: str, length: int, width: type[np.unsignedinteger]) -> None:
        store, name = fs.FileSystem.from_uri(path)
        self.length, self.n_tokens, self.n_sequences = length, 0, 0
        # Tokens not yet written, and the documents that end among them with the places after their last tokens.
        self.ids, self.docs, self.ends = np.zeros(0, width), [], np.zeros(0, np.int64)
        ended = pa.list_(pa.struct({"doc_id": pa.int64(), "end": pa.int32()}))
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(width), length), "mask": pa.list_(pa.bool_(), length),
                                 "ended": ended})
        self.out = store.open_output_stream(name)
        self.file = pa.ipc.new_file(self.out, self.schema)

    def add(self, docs: list[int | None], ids: list[bytes]) -> None:
        """Append whole documents, each with one token at least."""
        new = np.frombuffer(b"".join(ids), np.uint32).astype(self.ids.dtype)
        self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum([len(x) // 4 for x in ids])])
        self.ids = np.concatenate([self.ids, new])
        self.docs += docs
        self.n_tokens += len(new)
        while len(self.ids) >= ROWS * self.length:
            self._write(ROWS)

    def _write(self, rows: int) -> None:
        size = rows * self.length
        ids, self.ids = self.ids[:size], self.ids[size:]
        n = int(np.searchsorted(self.ends, size, "right"))
        sequence, end = np.divmod(self.ends[:n] - 1, self.length)
        ended = pa.StructArray.from_arrays([pa.array(self.docs[:n], pa.int64()), pa.array(end + 1, pa.int32())], ["doc_id", "end"])
        self.docs, self.ends = self.docs[n:], self.ends[n:] - size
        borders = np.searchsorted(sequence, np.arange(rows + 1)).astype(np.int32)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(np.pad(ids, (0, size - len(ids)))), self.length),
                   pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(ids)), self.length),
                   pa.ListArray.from_arrays(pa.array(borders), ended)]
        self.file.write_batch(pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, self.schema.types)], schema=self.schema))
        self.n_sequences += rows

    def close(self) -> None:
        if len(self.ids):
            self._write(-(-len(self.ids) // self.length))
        self.file.close()
        self.out.close()


def write_sequences(docs: DataFrame, tokenizer: str, end: int, length: int = LENGTH) -> DataFrame:
    """Write the token ids of ``docs(doc_id, text)``, each document followed by the id ``end``; returns the files' table.

    The table has one row a file, ``(part, path, n_tokens, n_sequences)``; its documents come after those of all files
    with a smaller ``part``. Files lie under ``spark.checkpoint.dir``, which must be a store that pyarrow can open.

    A null or empty text is the end id alone. Null document ids come first. Documents with equal ids are all written, in
    an order that depends on their texts only. An empty table writes no file. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "token-sequences")
    shared = spark.sparkContext.broadcast({"vocabulary": read_vocabulary(spark, tokenizer)})
    last = int(end).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, file = shared.value, None
        if "encoder" not in kept:
            kept["encoder"] = Encoder(kept["vocabulary"])
        largest = max(kept["encoder"].texts)
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if batch.num_rows:
                file = file or SequenceWriter(path, length, np.uint16 if max(largest, end) < 1 << 16 else np.uint32)
                file.add(batch.column(0).to_pylist(), [kept["encoder"].encode(x.as_py() or "") + last for x in batch.column(1)])
        if file:
            file.close()
            row = {"part": part, "path": path, "n_tokens": file.n_tokens, "n_sequences": file.n_sequences}
            types = {"part": pa.int32(), "path": pa.string(), "n_tokens": pa.int64(), "n_sequences": pa.int64()}
            yield pa.RecordBatch.from_pylist([row], pa.schema(types))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The last column only parts equal rows, so that a row repeated very often still spreads over many files.
    ordered = texts.orderBy("doc_id", F.xxhash64("text"), F.monotonically_increasing_id())
    return stored(ordered.mapInArrow(write, FILES), "token-files")


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open one file for reading by position; a local file is mapped into memory, not read."""
    store, name = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name))


def sequence(file: pa.ipc.RecordBatchFileReader, number: int) -> tuple[pa.Array, pa.Array]:
    """The ids and the mask of one sequence of an open file, as views of the file's own memory."""
    batch, row = file.get_batch(number // ROWS), number % ROWS
    length = file.schema.field("ids").type.list_size
    return batch.column("ids").values.slice(row * length, length), batch.column("mask").values.slice(row * length, length)


def read_documents(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files: ``start`` counts the tokens of all documents before it.

    ``files`` is the table that ``write_sequences`` returns. ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for b in batches for r in b.to_pylist()):
            file, begun = open_sequences(path), b""
            length = file.schema.field("ids").type.list_size
            for i in range(file.num_record_batches):
                batch = file.get_batch(i)
                ended, n_tokens = batch.column("ended"), batch.column("mask").values.true_count
                data = batch.column("ids").values.to_numpy(zero_copy_only=True)[:n_tokens].astype(np.uint32).tobytes()
                places = ended.flatten()
                ends = (ended.value_parent_indices().to_numpy() * length + places.field("end").to_numpy()) * 4
                found = [data[a:b] for a, b in zip([0, *ends], ends)]
                if found:
                    found[0], begun = begun + found[0], b""
                begun += data[ends[-1] if len(ends) else 0:]
                starts = start + np.cumsum([0, *(len(x) // 4 for x in found)])
                start = int(starts[-1])
                yield pa.RecordBatch.from_arrays(
                    [places.field("doc_id"), pa.array(starts[:-1], pa.int64()), pa.array(found, pa.binary())],
                    ["doc_id", "start", "ids"])

    # One task a file.
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")

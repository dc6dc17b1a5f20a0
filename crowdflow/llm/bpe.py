"""Encoding texts to token ids and back with a word-level byte-pair vocabulary."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE = 400_000
# Texts with other characters than these are split by the tokenizer's own rules: letter classes may differ between
# Unicode versions there, and Python alone takes 1C to 1F for white space.
OTHER = re.compile("[^\x00-\x1b\x20-\u017f]")
SPACE = re.compile("[ \t-\r]+")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer's JSON file, read through Spark so that it may lie in any store."""
    return spark.read.text(path, wholetext=True).first()[0]


class Encoder(dict):
    """Token ids of words, kept as little-endian 32-bit numbers.

    A byte pair that occurs inside no token of the vocabulary can never be merged, so it marks a certain cut: the
    fragments on both sides are encoded alone and joined. Fragments and strings are remembered, since most of a
    corpus repeats; the memory is emptied when it holds ``CACHE`` strings, which changes no result.
    """

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        spec = json.loads(vocabulary)
        model, letters = spec["model"], byte_letters()
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.texts = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: array("I", [t["id"]]).tobytes() for t in spec["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for kind in "LN":
            pattern = pattern.replace(r"\p{%s}" % kind, "".join(
                chr(c) for c in range(0x250) if unicodedata.category(chr(c))[0] == kind))
        self.words = re.compile(pattern)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.letters, self.back = letters, {c: b for b, c in letters.items()}
        tokens = [[self.back[c] for c in t.removesuffix(end)] for t in ids]
        self.joined = {pair for t in tokens for pair in zip(t, t[1:])}
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        # Only the last fragment of a word may take tokens that end a word.
        self.models = {True: BPE(ids, merges, end_of_word_suffix=end), False: BPE(ids, merges)}

    def fragment(self, letters: str, final: bool) -> bytes:
        return array("I", [t.id for t in self.models[final].tokenize(letters)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        """Ids of one word, cut wherever no token can span two bytes."""
        data = word.encode()
        letters = word if word.isalpha() and word.isascii() else "".join(map(self.letters.__getitem__, data))
        if self.joined.issuperset(zip(data, data[1:])):
            ids = self.fragment(letters, True)
        else:
            cuts = [0, *(i for i, p in enumerate(zip(data, data[1:]), 1) if p not in self.joined), len(data)]
            ids = b"".join([self.fragment(letters[a:b], b == len(data)) for a, b in zip(cuts, cuts[1:])])
        if len(self) >= CACHE:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def split(self, text: str) -> list[str]:
        """The normalised words of a text."""
        if not OTHER.search(text):
            return self.words.findall((text if text.isascii() else unicodedata.normalize("NFC", text)).lower())
        if len(chunks := SPACE.split(text)) > 1:
            return [w for chunk in chunks for w in self.split(chunk)]
        plain = self.tokenizer.normalizer.normalize_str(text)
        return [bytes(map(self.back.__getitem__, w)).decode() for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; special tokens written out in it get their own ids."""
        if not any(t in text for t in self.special):
            return b"".join(map(self.__getitem__, self.split(text)))
        return b"".join(self.special.get(p) or b"".join(map(self.__getitem__, self.split(p)))
                        for p in self.cut_special.split(text))

    def decode(self, ids: bytes) -> str:
        """The vocabulary's tokens for ``ids``, joined by spaces, special ones included."""
        return " ".join(map(self.texts.__getitem__, array("I", ids)))


def encode_texts(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """``(doc_id, ids)``, with ``decoded`` on request, for every whole text of ``docs(doc_id, text)``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers. ``tokenizer`` is the path of a tokenizer's
    JSON file of the kind that drops white space, lowers case and marks the ends of words. A null text is empty
    and has no ids. Repeated rows give repeated results; other columns are ignored.
    """
    # A worker keeps its copy of this, and with it the encoder and what it remembers, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": read_vocabulary(docs.sparkSession, tokenizer)})
    names = ["doc_id", "ids", "decoded"][:2 + decode]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "encoder" not in kept:
            kept["encoder"] = Encoder(kept["vocabulary"])
        encoder = kept["encoder"]
        for batch in batches:
            ids = [encoder.encode(x.as_py() or "") for x in batch.column(1)]
            columns = [batch.column(0), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array(map(encoder.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, ids binary" + ", decoded string" * decode
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)

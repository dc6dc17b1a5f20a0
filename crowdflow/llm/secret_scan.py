"""Secrets in texts: known formats, and random-looking strings found by their entropy."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known formats: pattern, group whose length counts, and the least length.
FORMATS = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
ENTROPY = "entropy"
KINDS = [*FORMATS, ENTROPY]
WINDOW = 24
CANDIDATE = re.compile(r"(?a)[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes of candidates and the bits per character from which a window of them looks random.
CLASSES = [(re.compile(r"[0-9a-fA-F-]+"), 3.2), (re.compile(r"[A-Z0-9_-]+"), 3.8), (re.compile(r"[a-z0-9_-]+"), 3.8),
           (re.compile(r".+"), 4.0)]
# Long strings that are no secrets: universally unique ids, words without digits, paths of words.
ALLOWED = [r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[A-Za-z/_=+-]+", r"[0-9_=+/-]+"]
SPANS = "array<struct<kind: string, start: int, end: int>>"


def random_spans(text: str, start: int, limit: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` covered by windows with at least ``limit`` bits of Shannon entropy per character.

    The entropy is log2(w) - sum(c * log2(c)) / w over the counts c in a window of w characters. Moving the window
    by one changes two counts, so each step costs the same at any window length.
    """
    weight = [0.0, 0.0] + [c * math.log2(c) for c in range(2, window + 1)]
    counts: dict[str, int] = {}
    total, most = 0.0, window * (math.log2(window) - limit) + 1e-9
    begin = end = -1
    for i, new in enumerate(text):
        c = counts.get(new, 0)
        total += weight[c + 1] - weight[c] if c < window else 0.0
        counts[new] = c + 1
        if i >= window:
            old = text[i - window]
            c = counts[old]
            total += weight[c - 1] - (weight[c] if c <= window else weight[window])
            counts[old] = c - 1
        if i >= window - 1 and total <= most:
            if begin >= 0 and i - window + 1 <= end:
                end = i + 1
            else:
                if begin >= 0:
                    yield start + begin, start + end
                begin, end = i - window + 1, i + 1
    if begin >= 0:
        yield start + begin, start + end


def parts_outside(start: int, end: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the sorted, disjoint spans ``known`` leave of a stretch."""
    for a, b in islice(known, bisect_right(known, start, key=lambda x: x[1]), None):
        if a >= end:
            break
        if a > start:
            yield start, a
        start = b
    if start < end:
        yield start, end


def secret_spans(text: str, allowed: re.Pattern[str]) -> list[tuple[int, int, int]]:
    """Sorted ``(start, kind, end)`` of all secrets in code points; kind is a position in ``KINDS``.

    Random-looking stretches are added where the allow-list does not hold. Known formats are cut out of them, and
    every part that remains is reported if it holds a letter or digit.
    """
    found = []
    for kind, (pattern, group, least) in enumerate(FORMATS.values()):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known: list[tuple[int, int]] = []
    for a, _, b in sorted(found):
        if known and a <= known[-1][1]:
            known[-1] = known[-1][0], max(b, known[-1][1])
        else:
            known.append((a, b))
    for m in CANDIDATE.finditer(text):
        word = m.group()
        if allowed.fullmatch(word):
            continue
        limit = next(bits for chars, bits in CLASSES if chars.fullmatch(word))
        found += [(a, len(FORMATS), b) for stretch in random_spans(word, m.start(), limit)
                  for a, b in parts_outside(*stretch, known) if any(map(str.isalnum, text[a:b]))]
    return sorted(found)


def find_secrets(docs: DataFrame, allow: list[str] | None = None) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``; spans are ordered by start, then kind.

    ``allow`` adds patterns that, where they match a whole candidate string, keep it from being reported for its
    entropy; known formats are always reported. A null or empty text has no spans. Whole texts are scanned.
    """
    allowed = "|".join(f"(?:{p})" for p in [*ALLOWED, *(allow or [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(allowed)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(x.as_py() or "", pattern)]
                     for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """All rows of ``docs`` with its columns, each secret in ``text`` replaced by ``mark``; ``n_chars`` follows if present."""
    allowed = "|".join(f"(?:{p})" for p in ALLOWED)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(allowed)
        for batch in batches:
            texts = []
            for x in batch.column(at):
                text, parts, last = x.as_py(), [], 0
                for a, _, b in secret_spans(text or "", pattern):
                    if a >= last:
                        parts += [text[last:a], mark]
                    last = max(last, b)
                texts.append("".join([*parts, text[last:]]) if parts else text)
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    clean = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
    return clean

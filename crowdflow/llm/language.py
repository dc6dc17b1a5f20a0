"""Language of texts by a small recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdflow.operators.joins import broadcast_if_small

UNKNOWN = "und"
STEPS = 64
HIDDEN = 8
TOGETHER = 2048
WAYS = ("ahead", "back")


@dataclass
class ByteTagger:
    """A bidirectional gated recurrent network that gives every byte of a piece of text a language.

    Each direction has input weights for each byte (3H x 256, for the reset gate, the update gate and the new state)
    and recurrent weights (3H x H); both states together feed a softmax over the languages. Arrays hold pieces of
    text in their last dimension, so that each step works on long rows.
    """

    languages: list[str]
    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            rng = np.random.default_rng(self.seed)
            shapes = {"out": (len(self.languages), 2 * HIDDEN), "bias": (len(self.languages), 1)}
            for way in WAYS:
                shapes |= {f"{way}_in": (3 * HIDDEN, 256), f"{way}_rec": (3 * HIDDEN, HIDDEN)}
            self.weights = {k: (rng.standard_normal(s) * (0 if k == "bias" else 0.3)).astype(np.float32)
                            for k, s in shapes.items()}

    def states(self, data: np.ndarray, way: str, out: np.ndarray, keep: list | None = None) -> None:
        """Write the state after each byte of ``data`` (steps x pieces) to ``out``; 'back' reads from the end."""
        into, rec = self.weights[f"{way}_in"], self.weights[f"{way}_rec"]
        h = np.zeros((HIDDEN, data.shape[1]), np.float32)
        x, u = np.empty((2, 3 * HIDDEN, data.shape[1]), np.float32)
        gates, r, z, new = x[:2 * HIDDEN], x[:HIDDEN], x[HIDDEN:2 * HIDDEN], x[2 * HIDDEN:]
        for t in range(len(data)) if way == "ahead" else range(len(data) - 1, -1, -1):
            np.take(into, data[t], axis=1, out=x, mode="clip")
            np.matmul(rec, h, out=u)
            gates += u[:2 * HIDDEN]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            before = u[2 * HIDDEN:].copy() if keep is not None else None
            u[2 * HIDDEN:] *= r
            new += u[2 * HIDDEN:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, h.copy(), r.copy(), z.copy(), new.copy(), before))
            h -= new
            h *= z
            h += new
            out[t] = h

    def label(self, data: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probabilities of each language at each byte: steps x languages x pieces."""
        both = np.empty((len(data), 2 * HIDDEN, data.shape[1]), np.float32)
        for i, way in enumerate(WAYS):
            self.states(data, way, both[:, i * HIDDEN:(i + 1) * HIDDEN], None if keep is None else keep.setdefault(way, []))
        if keep is not None:
            keep["both"] = both
        scores = self.weights["out"] @ both
        scores += self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
        keep: dict = {}
        error = self.label(data, keep)
        error[:, target, np.arange(data.shape[1])] -= 1
        error /= data.size
        grads = {"out": (error @ keep["both"].transpose(0, 2, 1)).sum(0), "bias": error.sum((0, 2))[:, None]}
        down = self.weights["out"].T @ error
        for i, way in enumerate(WAYS):
            rec = self.weights[f"{way}_rec"]
            g_in, g_rec = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(rec)
            dh = np.zeros((HIDDEN, data.shape[1]), np.float32)
            for t, h, r, z, new, u in reversed(keep[way]):
                dh = dh + down[t, i * HIDDEN:(i + 1) * HIDDEN]
                d_new = dh * (1 - z) * (1 - new * new)
                d_gates = [d_new * u * r * (1 - r), dh * (h - new) * z * (1 - z)]
                np.add.at(g_in, data[t], np.concatenate([*d_gates, d_new]).T)
                d_u = np.concatenate([*d_gates, d_new * r])
                g_rec += d_u @ h.T
                dh = dh * z + rec.T @ d_u
            grads |= {f"{way}_in": g_in.T, f"{way}_rec": g_rec}
        return grads

    def fit(self, data: np.ndarray, target: np.ndarray, rounds: int, batch: int = 256, rate: float = 0.02) -> None:
        """Adam over shuffled batches, with a rate that falls to zero."""
        rng = np.random.default_rng(self.seed)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        steps = [s for _ in range(rounds) for s in np.array_split(rng.permutation(len(data)), max(1, len(data) // batch))]
        for n, some in enumerate(steps, 1):
            for k, g in self.gradients(data[some].T.astype(np.intp), target[some]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                now = rate * (1 - n / (len(steps) + 1))
                self.weights[k] -= now * (first[k] / (1 - 0.9 ** n)) / (np.sqrt(second[k] / (1 - 0.99 ** n)) + 1e-8)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each text. Texts are cut into pieces, so long ones fit in memory."""
        sizes = np.array([-(-len(t) // STEPS) for t in texts])
        ends = np.cumsum(sizes)
        total = np.zeros((len(texts), len(self.languages)))
        data = np.frombuffer(b"".join(t.ljust(n * STEPS, b" ") for t, n in zip(texts, sizes)), np.uint8).reshape(-1, STEPS)
        for i in range(0, len(data), TOGETHER):
            piece = self.label(data[i:i + TOGETHER].T.astype(np.intp)).mean(0).T
            np.add.at(total, np.searchsorted(ends, np.arange(i, i + len(piece)), side="right"), piece)
        return total / np.maximum(sizes, 1)[:, None]


def training_pieces(docs: DataFrame, sample: int, pieces: int) -> DataFrame:
    """About ``sample`` documents, spread evenly over the languages, with ``pieces`` random pieces of each text."""
    counts = docs.groupBy("lang").agg(F.count("*").alias("n"))
    share = counts.crossJoin(F.broadcast(counts.agg(F.count("*").alias("k"))))  # one row
    share = share.select("lang", (F.lit(sample) / F.col("k") / F.col("n")).alias("share"))
    rank = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    size = F.greatest(F.octet_length("text") - STEPS, F.lit(0)) + 1
    starts = F.array(*[F.pmod(F.xxhash64("doc_id", F.lit(i)), size) + 1 for i in range(pieces)])
    return (docs.join(broadcast_if_small(share), "lang").where(rank < F.col("share")).withColumn("start", F.explode(starts))
            .select("doc_id", "start", "lang", F.substring(F.col("text").cast("binary"), F.col("start").cast("int"), F.lit(STEPS)).alias("piece")))


def train_tagger(docs: DataFrame, sample: int = 2000, pieces: int = 4, rounds: int = 8) -> ByteTagger:
    """Fit the network on a bounded sample of ``docs(doc_id, text, lang)``: about ``sample`` documents, whatever the input."""
    known = docs.where("lang is not null and length(text) > 0")
    rows = sorted(training_pieces(known, sample, pieces).distinct().collect())
    languages = sorted({r.lang for r in rows})
    tagger = ByteTagger(languages)
    if len(languages) > 1:
        data = np.frombuffer(b"".join(bytes(r.piece).ljust(STEPS, b" ") for r in rows), np.uint8).reshape(-1, STEPS)
        tagger.fit(data, np.array([languages.index(r.lang) for r in rows]), rounds)
    return tagger


def identify_languages(docs: DataFrame, tagger: ByteTagger) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every whole text of ``docs(doc_id, text)``.

    Every byte is labelled; the document gets the language with the highest mean probability, which is the score.
    A text that is null or has no letter, or any text if no language was learned, is ``und`` with score 0.
    """
    languages, weights = tagger.languages, tagger.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ByteTagger(languages, weights=weights)
        for batch in batches:
            texts = [t if t and languages else b"" for t in batch.column(1).to_pylist()]
            names, scores = [], []
            for i in range(0, len(texts), 256):
                some = texts[i:i + 256]
                found = model.pooled(some) if any(some) else np.zeros((len(some), 1))
                best = found.argmax(1)
                names += [languages[b] if t else UNKNOWN for b, t in zip(best, some)]
                scores += [min(1.0, float(f[b])) if t else 0.0 for f, b, t in zip(found, best, some)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    text = F.when(F.col("text").rlike("\\p{L}"), F.col("text").cast("binary"))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")

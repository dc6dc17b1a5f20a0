"""Text statistics equal a plain count; cutoffs keep to their limit; odd documents have defined results."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from crowdflow.llm.quality import binomial_tail, judge_quality, keep_good, text_statistics
from tests.llm.rows import ODD, documents


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else set(windows)
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = ODD + ["\n".join(" ".join(rng.choice("abc#") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(0, 9)))
                   for _ in range(200)]
    rows = text_statistics(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert got == plain_statistics(texts[r.doc_id]), repr(texts[r.doc_id])[:80]


def test_binomial_tail_is_exact(spark):
    cases = [(n, k) for n in (1, 10, 400) for k in (0, 1, 3) if k <= n * 0.02]
    df = spark.createDataFrame(cases, "n long, k long").select("n", "k", binomial_tail(F.col("n"), F.col("k"), 0.02).alias("p"))
    for r in df.collect():
        exact = sum(math.comb(r.n, i) * 0.02 ** i * 0.98 ** (r.n - i) for i in range(r.k + 1))
        assert abs(r.p - exact) < 1e-9


def test_learned_cutoffs_reject_junk_and_keep_good_documents(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(900)]
    good = [" ".join(rng.sample(words, 40)) for _ in range(1500)]
    junk = [" ".join(w + "###" for w in rng.sample(words, 40)) for _ in range(200)]
    docs = documents(spark, good + junk, ["en"] * 1700)
    labels = spark.createDataFrame([(i, int(i < 1500), 0) for i in range(0, 1700, 1)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in judge_quality(docs, labels).where("kept").collect()}
    assert kept == set(range(1500))


def test_small_languages_keep_good_documents_that_look_like_junk_elsewhere(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(900)]
    good = [" ".join(rng.sample(words, 40)) for _ in range(3000)]
    marked = [" ".join(w + "###" for w in rng.sample(words, 40)) for _ in range(210)]
    # The last ten are good documents of a language that is written with many symbols.
    docs = documents(spark, good + marked, ["en"] * 3200 + ["xx"] * 10)
    labels = spark.createDataFrame([(i, int(not 3000 <= i < 3200)) for i in range(3210)], "doc_id long, quality int")
    kept = {r.doc_id for r in judge_quality(docs, labels).where("kept").collect()}
    assert kept == {*range(3000), *range(3200, 3210)}


def test_odd_documents_without_labels(spark):
    docs = documents(spark, [*ODD, "ten words are enough for a text to pass here"])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.doc_id for r in judge_quality(docs, none).where("kept").collect()] == [len(ODD)]
    assert keep_good(docs, none).columns == docs.columns
    assert judge_quality(docs.where("false"), none).count() == 0

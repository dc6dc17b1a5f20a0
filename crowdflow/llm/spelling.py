"""Spelling variants: words one edit apart, and the common form that each rare one stands for.

Of two words one edit apart, one is cut into two disjoint chunks. The edit lies in one of them, so the other chunk occurs
whole in the second word, shifted by one place at most. So each word is stored under its two chunks, looks others up by
its own grams at all places where such a chunk may lie, and every pair found is verified.

Where too many words share a chunk, the part that holds the edit is cut again and the word is stored under all that
remains, down to single characters, so no group of words is ever compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdflow.llm.scratch import stored

WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
# Pairs that one chunk may put to the test; beyond that its words are split further.
MAX_PAIRS = 20_000
# How much more frequent a word must be than its variant.
DOMINANCE = 2


def count_words(docs: DataFrame, pattern: str = WORD, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of all words of ``docs(text)`` with A-Z lower-cased, if long and frequent enough."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(pattern), F.lit(0))).alias("word"))
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _part(word: str, start: Column | int, end: Column | str) -> Column:
    """Code points ``start`` to ``end`` of a word, counted from 0, the end excluded."""
    end = F.col(end) if isinstance(end, str) else end
    return F.substring(F.col(word), (F.lit(start) if isinstance(start, int) else start) + 1, end - start)


def _cut(words: DataFrame) -> DataFrame:
    """Each row for both halves of its span ``[lo, hi)``, where the edit may lie."""
    middle = F.floor((F.col("lo") + F.col("hi")) / 2).cast("int")
    halves = F.array(F.struct(F.col("lo"), middle.alias("hi")), F.struct(middle.alias("lo"), F.col("hi")))
    others = [c for c in words.columns if c not in ("lo", "hi", "rest")]
    cut = words.select(*others, F.explode(halves).alias("span")).select(*others, "span.lo", "span.hi")
    after = _part("word", F.col("hi") + F.col("longer"), F.length("word"))
    return cut.withColumn("rest", F.xxhash64(_part("word", 0, "lo"), after))


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)``: each pair of different words of ``words(word)`` that one insertion, deletion or replacement parts, once.

    ``words`` holds no word twice.
    """
    chunk = ["length", "lo", "rest"]
    whole = words.select("word", F.lit(0).alias("lo"), F.length("word").alias("hi"), F.length("word").alias("length"))
    # As the shorter or equal word of a pair, and as the equal or longer one, looking for words of each length.
    kept = whole.withColumn("longer", F.lit(0))
    grams = whole.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "word", "lo", (F.col("hi") - F.col("longer")).alias("hi"), (F.col("length") - F.col("longer")).alias("length"), "longer")
    found = []
    while True:
        kept, grams = _cut(kept), _cut(grams)
        sides = kept.select(*chunk, "hi", F.lit(1).alias("k"), F.lit(0).alias("g")).union(
            grams.select(*chunk, "hi", F.lit(0), F.lit(1)))
        crowded = stored(sides.groupBy(*chunk, "hi").agg(F.sum("k").alias("k"), F.sum("g").alias("g")).where(
            (F.col("k") * F.col("g") > MAX_PAIRS) & (F.col("hi") - F.col("lo") > 1)).select(*chunk), "crowded-chunks")
        split = not crowded.isEmpty()
        calm = [side.join(crowded, chunk, "left_anti") if split else side for side in (kept, grams)]
        found.append(_verified(*calm))
        if not split:
            break
        kept, grams = (stored(side.join(crowded, chunk, "left_semi").select(side.columns), "crowded-words") for side in (kept, grams))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs


def _verified(kept: DataFrame, grams: DataFrame) -> DataFrame:
    """Pairs under equal chunks that are one edit apart, each only where the words first differ."""
    other = grams.select("length", "lo", "rest", F.col("word").alias("b"), "longer")
    same = ["length", "lo", "rest"]
    a = kept.select(*[F.col(c).alias(f"_{c}") for c in same], F.col("word").alias("a"), "hi")
    met = (F.col("_length") == F.col("length")) & (F.col("_lo") == F.col("lo")) & (F.col("_rest") == F.col("rest"))
    once = (F.col("longer") == 1) | (F.col("a") < F.col("b"))
    differ = (_part("a", 0, "lo") == _part("b", 0, "lo")) & (
        (F.col("hi") == F.col("length")) | (_part("a", 0, "hi") != _part("b", 0, "hi")))
    return a.join(other, met & once & differ & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``forms(word, form)`` ends. Each step doubles the distance covered."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "last-forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "last-forms")


def group_variants(words: DataFrame, dominance: float = DOMINANCE) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``words(word, n)``.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (of equals, the first in code-point
    order) if it is at least ``dominance`` times as frequent as the word, else null; ``form_n`` is its count. ``root`` is
    the last word when forms are followed, the word itself if it has none.

    A word given in several rows counts as one, with their sum. Null and empty words and null counts are left out. An
    empty table gives no rows; other columns are ignored.
    """
    words = stored(words.where("word <> '' and n is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = both.join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    judged = words.join(best, "word", "left")
    dominant = F.col("form_n") >= dominance * F.col("n")
    judged = stored(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                  F.when(dominant, F.col("form")).alias("form"), F.when(dominant, F.col("form_n")).alias("form_n")),
                    "word-forms")
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Quality rules whose cutoffs are certified on labelled documents."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdflow.llm.scratch import stored

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# What each rule measures; a document is rejected from the cutoff on.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9)


def _after(items: Column, n: int) -> Column:
    return F.slice(items, n + 1, F.greatest(F.size(items) - n, F.lit(0)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with counts over every whole text.

    Adds n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines and n_repeat_words (words in
    5-word windows that occur more than once in the text). A null text has no words. All counts stay
    within the row, so a very long text or a frequent word moves nothing between tasks.
    """
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    split = docs.select(
        *others, F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "").alias("_words"), lines.alias("_lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"))
    counted = split.select(
        *others, "n_symbols", "n_capitals", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_one"))

    # Hashes of windows of 2, 4 and then 5 words, each from two of the step before.
    def hashed(a: Column, b: Column) -> Column:
        return F.xxhash64(a, b)

    kept = [c for c in counted.columns if c != "_one"]
    pairs = counted.select(*kept, "_one", F.zip_with("_one", _after(F.col("_one"), 1), hashed).alias("_two"))
    fours = pairs.select(*kept, "_one", F.zip_with("_two", _after(F.col("_two"), 2), hashed).alias("_four"))
    windows = fours.select(*kept, F.slice(
        F.zip_with("_four", _after(F.col("_one"), WINDOW - 1), hashed), 1,
        F.greatest(F.size("_one") - (WINDOW - 1), F.lit(0))).alias("_windows"))

    # Where a window repeats: sort hashes with their positions, and compare neighbours.
    places = windows.select(*kept, F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.col("_windows")).alias("_windows"))
    ordered = places.select(*kept, F.expr("sort_array(transform(_windows, (h, i) -> struct(h, cast(i as bigint) as i)))").alias("_sorted"))
    same = F.expr("""array_compact(zip_with(_sorted, slice(_sorted, 2, greatest(size(_sorted) - 1, 0)),
        (a, b) -> if(a.h = b.h, array(a.i, b.i), null)))""")
    repeated = ordered.select(*kept, F.sort_array(F.array_distinct(F.flatten(same))).alias("_starts"))
    steps = F.zip_with("_starts", _after(F.col("_starts"), 1),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"))
    return repeated.select(*kept, F.coalesce(
        F.aggregate(steps, F.lit(0).cast("long"), lambda s, x: s + x), F.lit(0)).alias("n_repeat_words"))


def base_failed() -> Column:
    """The fixed rules: too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """The exact chance of at most ``k`` hits in ``n`` trials at ``rate``; 1 where k is above the expected count."""
    odds = (1 - rate) / rate
    start = F.struct(F.lit(1.0).alias("s"), (n * F.lit(math.log1p(-rate))).cast("double").alias("log"))

    def step(acc: Column, j: Column) -> Column:
        ratio = (j * F.lit(odds) / (n - j + 1)).cast("double")
        return F.struct((1 + acc["s"] * ratio).alias("s"), (acc["log"] - F.log(ratio)).alias("log"))

    hits = F.filter(F.sequence(F.lit(0).cast("long"), k.cast("long")), lambda j: j > 0)
    chance = F.aggregate(hits, start, step, lambda acc: F.exp(acc["log"] + F.log(acc["s"])))
    return F.when(k <= n * rate, chance).otherwise(1.0)


def certified_cutoffs(labelled: DataFrame, stratum: str, max_loss: float, doubt: float) -> DataFrame:
    """Per stratum one certified cutoff for each measure, null where none is certified or useful.

    ``labelled`` has the measures, the stratum and ``quality`` (1 good, 0 bad). A cutoff is certified when
    the exact binomial test shows that it rejects less than its part of ``max_loss`` of good documents.
    ``doubt`` is shared among all tests of all strata (Bonferroni). Among certified cutoffs the one with the
    most bad documents rejected less ten times the good ones wins; ties go to the mildest.
    """
    rate = max_loss / len(MEASURES)
    hits = [F.struct(F.lit(m).alias("measure"), F.lit(c).alias("cutoff"),
                     F.count_if((F.col("quality") == 1) & (F.col(m) >= c)).alias("good"),
                     F.count_if((F.col("quality") == 0) & (F.col(m) >= c)).alias("bad"))
            for m in MEASURES for c in CUTOFFS]
    counts = labelled.groupBy(stratum).agg(
        F.count_if(F.col("quality") == 1).alias("n"), F.array(*hits).alias("_hits"))
    strata = counts.agg(F.count("*").alias("_strata"))
    tests = counts.join(F.broadcast(strata)).select(stratum, "n", "_strata", F.inline("_hits"))
    sure = binomial_tail(F.col("n"), F.col("good"), rate) <= doubt / (F.col("_strata") * len(hits))
    gain = F.col("bad") - 10 * F.col("good")
    chosen = [F.max(F.when((F.col("measure") == m) & (gain > 0), F.struct(gain.alias("gain"), "cutoff")))["cutoff"]
              .alias(m) for m in MEASURES]
    return tests.where(sure).groupBy(stratum).agg(*chosen)


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_loss: float = 0.04,
                  doubt: float = 0.05) -> DataFrame:
    """One row per document: its id, stratum and text statistics, ``base_failed`` and ``kept``.

    The fixed rules come first. Then a document is rejected if a measure reaches the cutoff of its stratum. A
    measure without a certified cutoff in a stratum rejects nothing there, since a cutoff that suits all strata
    together may reject most good documents of a small one. With probability 1 - ``doubt`` the cutoffs reject at
    most ``max_loss`` of the good documents that pass the fixed rules, in every stratum.

    ``labels(doc_id, quality)`` may cover any part of the documents; null labels are left out, and without labels
    only the fixed rules apply. A null stratum is a stratum of its own.
    """
    stats = text_statistics(docs.select(F.col("doc_id"), F.col(stratum).alias("stratum"), "text"))
    measures = [F.expr(rule).alias(name) for name, rule in MEASURES.items()]
    stats = stored(stats.select("*", *measures, base_failed().alias("base_failed")), "text-statistics")
    good = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = stats.where(~F.col("base_failed")).join(good, "doc_id")
    cutoffs = stored(certified_cutoffs(labelled, "stratum", max_loss, doubt), "quality-cutoffs")
    own = cutoffs.select(F.col("stratum").alias("_stratum"), *[F.col(m).alias(f"_own_{m}") for m in MEASURES])
    joined = stats.join(own, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    over = [F.coalesce(F.col(m) >= F.col(f"_own_{m}"), F.lit(False)) for m in MEASURES]
    rejected = reduce(lambda a, b: a | b, over)
    return joined.select(*stats.columns, (~F.col("base_failed") & ~rejected).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their columns unchanged."""
    kept = judge_quality(docs, labels).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_kept")), "left_semi")

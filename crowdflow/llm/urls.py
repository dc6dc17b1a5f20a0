"""URL filters: fixed rules by host and path, and learned rules over combinations of URL tokens."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdflow.llm.scratch import stored

LISTED = "label:block"
MIN_PAGES = 12
MIN_CONFIDENCE = 0.8


def url_host(url: Column) -> Column:
    """The host after the first ``://`` with A-Z in lower case; empty for a null url or one without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fixed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.com/en/`` to a verdict) for the host or a parent domain, else null."""
    ordered = sorted(rules, key=lambda r: (-len(r), r))
    fits = []
    for rule in ordered:
        domain, _, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: the labels of its host, its folders, and the names in its query with and without values."""
    def tokens(kind: str, text: Column, cut: str) -> Column:
        return F.transform(F.filter(F.split(text, cut), lambda x: x != ""), lambda x: F.concat(F.lit(kind + ":"), x))

    folders = F.regexp_extract(path, r"(?s)^/(.*)/", 1)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    pairs = tokens("query", query, "&")
    names = F.transform(pairs, lambda x: F.substring_index(x, "=", 1))
    return F.array_distinct(F.concat(tokens("host", host, r"\."), tokens("folder", folders, "/"), names, pairs))


def mine_rules(labelled: DataFrame, min_pages: int, min_confidence: float) -> DataFrame:
    """``(rule_id, size, item, token)``: combinations of tokens that mark bad pages, as an index from token to rule.

    ``labelled(tokens, bad)``. A rule needs ``min_pages`` bad pages, whatever the size of the table, and
    ``min_confidence``. A page matches if it has one token at least of each of the rule's ``size`` items.

    Tokens too rare for a rule are left out first. Those that always occur together are one item, and those that are a
    rule alone need no partner, so FP-growth lists combinations of the rest only. Rules that contain a shorter rule are
    pruned, since they match nothing more.
    """
    pages = stored(labelled.withColumn("id", F.monotonically_increasing_id()), "labelled-pages")
    uses = pages.select("id", "bad", F.explode("tokens").alias("token"))
    same = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"mark{i}") for i in range(2)]
    tokens = uses.groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), *same)
    by_use = Window.partitionBy("n", "mark0", "mark1")
    tokens = stored(tokens.where(F.col("n_bad") >= min_pages).select(
        "token", F.min("token").over(by_use).alias("item"), (F.col("n_bad") / F.col("n")).alias("share")), "url-tokens")
    alone = tokens.where(F.col("share") >= min_confidence).select(
        F.xxhash64("item").alias("rule_id"), F.lit(1).alias("size"), "item", "token")

    rest = tokens.where((F.col("share") < min_confidence) & (F.col("token") == F.col("item"))).select("token")
    items = uses.join(rest, "token").groupBy("id").agg(F.collect_list("token").alias("items"), F.first("bad").alias("bad"))
    items = stored(items.select(F.when(F.col("bad"), F.array_append("items", F.lit(LISTED))).otherwise(F.col("items")).alias("items")),
                   "url-items")
    n = items.count()
    if not n:
        return alone
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, min_pages / n), minConfidence=min_confidence).fit(items)
    rules = stored(model.associationRules.where(F.array_contains("consequent", LISTED)).select(
        F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.col("antecedent").alias("tokens")), "url-rules")
    index = rules.select("rule_id", F.size("tokens").alias("size"), F.explode("tokens").alias("item"))
    # A shorter rule is found through its tokens, as pages are.
    shorter = matched_rules(rules.select(F.col("rule_id").alias("id"), "tokens"), index.withColumn("token", F.col("item")))
    longer = shorter.where("id <> rule_id").select(F.col("id").alias("rule_id")).distinct()
    combined = index.join(longer, "rule_id", "left_anti").join(tokens.select("item", "token"), "item")
    return alone.unionByName(combined)


def matched_rules(items: DataFrame, index: DataFrame) -> DataFrame:
    """``(id, rule_id)`` where ``items(id, tokens)`` meet all items of a rule, by the inverted index of ``mine_rules``."""
    hits = items.select("id", F.explode("tokens").alias("token")).join(index, "token").select("id", "rule_id", "size", "item").distinct()
    return hits.groupBy("id", "rule_id").agg(F.count("*").alias("n"), F.first("size").alias("size")).where(
        "n = size").select("id", "rule_id")


def parsed_urls(df: DataFrame, *keep: str) -> DataFrame:
    """``keep``, ``url``, ``host``, ``path`` and the sorted ``tokens`` of each row's URL."""
    named = df.select(*keep, "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return named.withColumn("tokens", F.array_sort(url_tokens(F.col("url"), F.col("host"), F.col("path"))))


def judge_unseen_hosts(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE,
                       folds: int = 4) -> DataFrame:
    """``(host, pages, bad_pages, flagged, flagged_bad)``: how learned rules judge the pages of each labelled host.

    ``labelled(url, bad)``. Hosts are dealt into ``folds`` by hash, and the pages of each fold are judged by rules learned
    from the others, so a host's own labels never change what is flagged there. A port isn't part of a host. Rows with a
    null, and addresses without ``://`` or host, are left out.
    """
    known = parsed_urls(labelled.where("url is not null and bad is not null"), "bad")
    known = known.withColumn("host", F.regexp_replace("host", ":[0-9]*$", "")).where("host <> ''")
    # The host's own labels say nothing about other hosts.
    known = stored(known.select("host", "bad", F.filter("tokens", lambda t: ~t.startswith("host:")).alias("tokens"),
                                F.pmod(F.xxhash64("host"), F.lit(folds)).alias("fold")), "labelled-hosts")
    kinds = known.select("fold", "tokens").distinct().withColumn("id", F.xxhash64("tokens"))
    found = []
    for fold in range(folds):
        rules = stored(mine_rules(known.where(F.col("fold") != fold).select("tokens", "bad"), min_pages, min_confidence), "fold-rules")
        found.append(matched_rules(kinds.where(F.col("fold") == fold), rules).select("id", F.lit(fold).alias("fold")).distinct())
    flags = reduce(DataFrame.union, found).withColumn("hit", F.lit(True))
    judged = known.withColumn("id", F.xxhash64("tokens")).join(stored(flags, "flagged-urls"), ["id", "fold"], "left")
    hit = F.coalesce("hit", F.lit(False))
    return judged.groupBy("host").agg(F.count("*").alias("pages"), F.count_if("bad").alias("bad_pages"), F.count_if(hit).alias("flagged"),
                                      F.count_if(hit & F.col("bad")).alias("flagged_bad"))


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], min_pages: int = MIN_PAGES,
                min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(page_id, host, path, rule, learned, verdict)`` for every row of ``pages(page_id, url)``.

    The longest fixed rule decides; where none fits, a page is blocked if it has all tokens of a learned rule
    and allowed otherwise. ``learned`` tells whether a learned rule matches. ``labelled(url, bad)`` holds known
    pages; rows with a null in either are left out, and without any nothing is learned. Pages with equal tokens are
    judged once, so a host with a third of all pages costs one row for each of its token sets.
    """
    known = parsed_urls(labelled.where("url is not null and bad is not null"), "bad").select("tokens", "bad")
    learned = stored(mine_rules(known, min_pages, min_confidence), "url-rules")
    all_pages = parsed_urls(pages, "page_id").withColumn("id", F.xxhash64("tokens"))
    kinds = all_pages.groupBy("id").agg(F.first("tokens").alias("tokens"))
    # Stored, so that Spark knows its size and need not shuffle all pages by their tokens where few match.
    blocked = stored(matched_rules(kinds, learned).select("id").distinct(), "matched-urls").withColumn("hit", F.lit(True))
    rule = fixed_rule(F.col("host"), F.col("path"), rules)
    verdicts = reduce(lambda c, v: c.when(F.col("rule") == v[0], v[1]), rules.items(), F.when(F.lit(False), ""))
    out = all_pages.join(blocked, "id", "left").withColumn("rule", rule).withColumn("learned", F.coalesce("hit", F.lit(False)))
    return out.select("page_id", "host", "path", "rule", "learned", verdicts.when(
        F.col("rule").isNull() & F.col("learned"), "block").otherwise("allow").alias("verdict"))

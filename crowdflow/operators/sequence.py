"""Ordered, per-key sequence operations that stay balanced under skew.

Running totals and neighbour lookups need each key's rows in order, which a
plain window puts into one task per key.  A key can hold a large share of all
rows (a central plaza, a staff badge), so keys with more than ``target_rows``
rows are split into consecutive ranges of their ordering value at counted
quantiles, and ranges that are still too large are split again, each in the
same way.  So a range holds about ``target_rows`` rows however large the key is
and however its values are spread.  Work inside a range is an ordinary window;
the small per-range summaries carry totals and first rows across range borders.

Ordinary keys form one range (``_part = 0``) and cost only one count of rows by
a hash of the key; when no key is hot, no boundary work is planned at all.  The
tables of hot keys and borders stay in Spark and are broadcast only if small.

Rows may hold redelivered copies: with ``copies=True`` they are removed where
the rows of a key already are together, so they need no shuffle of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdflow.operators.joins import broadcast_if_small, join_null_safe
from crowdflow.session import run_dir

TARGET_ROWS = 2_000_000
# Ranges that one level of splitting gives at most; every row is compared with so many borders.
FANOUT = 64
PART = "_part"
# Keys are counted in so many groups before any is counted alone.
GROUPS = 65_536
# A task that removes copies gets about so many rows, in tables that need more than a few tasks.
TASK_ROWS = 1_000_000
MANY_TASKS = 8


def _range_value(df: DataFrame, col: str) -> Column:
    dtype = dict(df.dtypes)[col]
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(col))
    return F.col(col).cast("bigint")


def _borders(rows: DataFrame, keys: list[str], most: int, target_rows: int) -> DataFrame | None:
    """``keys`` and ``_cuts``: up to ``FANOUT`` ranges of ``_v`` for every key of more than ``most`` rows; None if there is none.

    A key whose rows all have one value can't be split.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    hot = sizes.where((F.col("_n") > most) & (F.col("_low") < F.col("_high"))).select(*keys, "_n", "_high").persist()
    if hot.count() == 0:
        hot.unpersist()
        return None
    found = join_null_safe(rows, broadcast_if_small(hot), keys, "inner")
    grid = [i / FANOUT for i in range(1, FANOUT)]
    cuts = found.groupBy(*keys, "_n", "_high").agg(F.percentile_approx("_v", grid, 10 * FANOUT).alias("_grid"))
    every = F.greatest(F.lit(1), F.floor(F.lit(FANOUT * target_rows) / F.col("_n"))).cast("int")
    cuts = cuts.select(*keys, "_high", every.alias("_every"), "_grid").select(*keys, "_high", F.array_distinct(F.filter(
        "_grid", lambda x, i: ((i + 1) % F.col("_every") == 0) & (x < F.col("_high")))).alias("_cuts"))
    # Where nearly all rows have the highest value, the others are cut off.
    cuts = cuts.select(*keys, F.when(F.size("_cuts") == 0, F.array(F.col("_high") - 1)).otherwise(F.col("_cuts")).alias("_cuts"))
    path = run_dir(rows.sparkSession, "key-ranges")
    cuts.write.mode("overwrite").parquet(path)
    hot.unpersist()
    return rows.sparkSession.read.schema(cuts.schema).parquet(path)


def _may_be_hot(rows: DataFrame, keys: list[str], target_rows: int) -> DataFrame | None:
    """The rows of the groups of keys that hold more than ``target_rows`` rows, or None if no group does."""
    group = F.pmod(F.xxhash64(*keys), F.lit(GROUPS))
    large = rows.groupBy(group.alias("_group")).agg(F.count("*").alias("_n")).where(F.col("_n") > target_rows).select("_group").collect()
    return rows.where(group.isin([r[0] for r in large])) if large else None


def _split_at(df: DataFrame, keys: list[str], cuts: DataFrame, value: Column) -> DataFrame:
    """``df`` with every range ``_part`` replaced by those that ``cuts`` makes of it, in order."""
    tagged = join_null_safe(df, broadcast_if_small(cuts), keys, "left")
    place = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(F.size(F.filter("_cuts", lambda c: c < value)) + 1)
    return tagged.withColumn(PART, F.col(PART) * (FANOUT + 1) + place).drop("_cuts")


def split_hot_keys(df: DataFrame, keys: list[str], range_col: str, target_rows: int = TARGET_ROWS) -> tuple[DataFrame, bool]:
    """Adds ``_part``: 0 for ordinary keys, 1.. for ranges of a hot key's ``range_col``.

    Returns the tagged frame and whether any key was split.  One partial aggregate
    finds the hot keys; only if there are any, further passes count the quantiles
    of their ordering value.  Rows of equal value stay together, so ordering by
    ``range_col`` within a key never crosses back into an earlier part.
    """
    tagged = df.withColumn(PART, F.lit(0).cast("bigint"))
    rows = _may_be_hot(df.select(*keys, _range_value(df, range_col).alias("_v"), F.lit(0).cast("bigint").alias(PART)), keys, target_rows)
    if rows is None:
        return tagged, False
    level, most = list(keys), target_rows
    while (cuts := _borders(rows, level, most, target_rows)) is not None:
        tagged, rows = (_split_at(x, level, cuts, v) for x, v in ((tagged, _range_value(df, range_col)), (rows, F.col("_v"))))
        rows = rows.where(F.col(PART) % (FANOUT + 1) > 0)
        # Quantiles are approximate: a range a little above the target isn't worth another pass.
        level, most = [*keys, PART], 2 * target_rows
    return tagged, level != keys


def _part_window(keys: list[str], order: list[Column]):
    return Window.partitionBy(*keys, PART).orderBy(*order)


def running_totals(df: DataFrame, keys: list[str], order_cols: list[str], values: dict[str, str | Column],
                   kind: str = "sum", include_current: bool = True, range_col: str | None = None,
                   target_rows: int = TARGET_ROWS, ranges: Column | None = None, copies: bool = False) -> DataFrame:
    """Adds, per key in ``order_cols`` order, the running ``kind`` ('sum' or 'max') of each value.

    ``values`` maps output names to value expressions.  With
    ``include_current=False`` the current row is left out (NULL before the
    first row).  The order columns must order rows totally within a key.
    ``ranges``, a whole number that never falls in that order, cuts every key
    where it changes, so no hot key has to be found; no key may be null then.
    """
    if ranges is None:
        parted, split = split_hot_keys(df, keys, range_col or order_cols[0], target_rows)
    else:
        parted, split = df.withColumn(PART, ranges.cast("bigint")), True
    if copies:
        tasks = df.count() // TASK_ROWS
        parted = parted.repartition(*([tasks] if tasks > MANY_TASKS else []), *keys, PART)
    staged = parted
    for name, expr in values.items():
        staged = staged.withColumn(f"_v_{name}", expr if isinstance(expr, Column) else F.col(expr))
    order = [F.col(c) for c in order_cols]
    frame = _part_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1)
    agg = F.sum if kind == "sum" else F.max
    local = staged
    if copies:
        # Copies are neighbours in the order that the totals need anyway.
        place = F.struct(*order)
        local = local.withColumn("_l_place", F.lag(place).over(_part_window(keys, order))).where(
            F.col("_l_place").isNull() | ~place.eqNullSafe(F.col("_l_place"))).drop("_l_place")
    for name in values:
        local = local.withColumn(f"_l_{name}", agg(f"_v_{name}").over(frame))
    if not split:
        out = local
        for name in values:
            out = out.withColumn(name, F.col(f"_l_{name}"))
        return out.drop(*[c for c in out.columns if c.startswith(("_v_", "_l_"))], PART)

    # Totals of earlier parts of split keys: one row per (key, part), a small table.
    if copies:
        # The columns that the windows read too, so both share one shuffle.
        staged = staged.select(*dict.fromkeys([*keys, PART, *order_cols, *[f"_v_{n}" for n in values]])).distinct()
    part_tot = ((staged.where(F.col(PART) > 0) if ranges is None else staged).groupBy(*keys, PART)
                .agg(*[agg(f"_v_{n}").alias(f"_p_{n}") for n in values]))
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_tot.select(*keys, PART, *[agg(f"_p_{n}").over(before).alias(f"_o_{n}") for n in values])
    # Plain equality lets the join use the partitions of the windows.
    out = join_null_safe(local, offsets, keys + [PART], "left") if ranges is None else local.join(offsets, [*keys, PART], "left")
    for name in values:
        lo, off = F.col(f"_l_{name}"), F.col(f"_o_{name}")
        if kind == "sum":
            combined = F.when(off.isNull(), lo).when(lo.isNull(), off).otherwise(lo + off)
        else:
            combined = F.when(off.isNull(), lo).when(lo.isNull(), off).otherwise(F.greatest(lo, off))
        out = out.withColumn(name, combined)
    drop = [c for c in out.columns if c.startswith(("_v_", "_l_", "_o_"))] + [PART]
    return out.drop(*drop)


def with_next(df: DataFrame, keys: list[str], order_cols: list[str], fields: list[str],
              name: str = "next", range_col: str | None = None, target_rows: int = TARGET_ROWS,
              previous: bool = False, copies: bool = False) -> DataFrame:
    """Adds struct column ``name``: the ``fields`` of the following row of the same key.

    With ``previous=True`` it holds the preceding row instead.  NULL where there
    is none.  Order columns must order rows totally within a key, except for copies.
    """
    range_col = range_col or order_cols[0]
    parted, split = split_hot_keys(df, keys, range_col, target_rows)
    order = [F.col(c) for c in order_cols]
    shift = F.lag if previous else F.lead
    sort_fields = list(dict.fromkeys(order_cols + fields))
    # Sorting compares numbers before texts.
    window = Window.partitionBy(F.xxhash64(*keys), *keys, PART).orderBy(*order)
    nxt = parted.withColumn(name, shift(F.struct(*[F.col(f) for f in (sort_fields if copies else fields)])).over(window))
    if copies:
        # Of the copies of a row, which are neighbours, the one beside another row stays.
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(name)[c]) for c in order_cols])
        nxt = nxt.where(F.col(name).isNull() | ~same).withColumn(name, F.when(F.col(name).isNotNull(), F.struct(
            *[F.col(name)[f].alias(f) for f in fields])))
    if not split:
        return nxt.drop(PART)

    # First (or last) row of every part of a split key, carried to the part after (or before) it.
    edge = F.max if previous else F.min
    edges = (parted.where(F.col(PART) > 0).groupBy(*keys, PART)
             .agg(edge(F.struct(*[F.col(c) for c in sort_fields])).alias("_edge")))
    across = Window.partitionBy(*keys).orderBy(PART)
    bridge = edges.select(*keys, PART, shift("_edge").over(across).alias("_nf"))
    joined = join_null_safe(nxt, bridge, keys + [PART], "left")
    bridged = F.when(F.col("_nf").isNull(), F.lit(None)).otherwise(
        F.struct(*[F.col("_nf")[f].alias(f) for f in fields]))
    return joined.withColumn(name, F.coalesce(F.col(name), bridged)).drop("_nf", PART)

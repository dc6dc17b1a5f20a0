"""Per-area limits: the fixed inline mapping, the limits table, and its checks.

Area names match exactly: no trimming, case folding or Unicode normalisation,
so a decomposed spelling of a listed name is a separate area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdflow.functions.columns import inline_limit
from crowdflow.functions.constants import DEFAULT_ALERT, DEFAULT_WARNING, SEED_THRESHOLDS
from crowdflow.operators.joins import broadcast_if_small, join_null_safe
from crowdflow.schemas import THRESHOLDS


def default_thresholds(spark: SparkSession) -> DataFrame:
    """The five seed rows of the limits table."""
    return spark.createDataFrame(SEED_THRESHOLDS, THRESHOLDS)


def with_inline_thresholds(occ: DataFrame) -> DataFrame:
    """Adds warning and alert limits from the fixed mapping; other areas get the defaults."""
    return occ.withColumn("warning_threshold", inline_limit("area_id", 0)).withColumn(
        "alert_threshold", inline_limit("area_id", 1))


def join_thresholds(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Adds the three limits of the row with exactly equal ``area_id``.

    A missing row or NULL value gives warning 99999 and alert 999999; comfort
    stays NULL.  The limits table is keyed by area, so it is broadcast when its
    checked size allows and shuffled otherwise.
    """
    limits = broadcast_if_small(thresholds.select(
        "area_id", "comfort_threshold", "warning_threshold", "alert_threshold"))
    joined = join_null_safe(df, limits, ["area_id"], "left")
    return (joined
            .withColumn("warning_threshold", F.coalesce("warning_threshold", F.lit(DEFAULT_WARNING)).cast("int"))
            .withColumn("alert_threshold", F.coalesce("alert_threshold", F.lit(DEFAULT_ALERT)).cast("int"))
            .withColumn("comfort_threshold", F.col("comfort_threshold").cast("int")))


def threshold_problems(thresholds: DataFrame) -> DataFrame:
    """One row per (area, problem): missing limits and limits out of order."""
    c, w, a = F.col("comfort_threshold"), F.col("warning_threshold"), F.col("alert_threshold")
    checks = [
        ("missing_comfort", c.isNull()),
        ("missing_warning", w.isNull()),
        ("missing_alert", a.isNull()),
        ("warning_not_below_alert", w.isNotNull() & a.isNotNull() & (w >= a)),
        ("comfort_not_below_warning", c.isNotNull() & w.isNotNull() & (c >= w)),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return (thresholds.select("area_id", F.explode(problems).alias("problem"),
                              "comfort_threshold", "warning_threshold", "alert_threshold"))


def areas_without_limits(events: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Areas seen in events that fall back to default limits: no row, or a NULL limit."""
    counts = (events.where(F.col("area_id").isNotNull())
              .groupBy("area_id").agg(F.count(F.lit(1)).cast("bigint").alias("events")))
    limits = broadcast_if_small(thresholds.select(
        "area_id", F.lit(True).alias("_has_row"),
        (F.col("warning_threshold").isNull() | F.col("alert_threshold").isNull()).alias("_null_limit")))
    joined = counts.join(limits, "area_id", "left")
    reason = F.when(F.col("_has_row").isNull(), F.lit("no_row")).when(F.col("_null_limit"), F.lit("null_limit"))
    return joined.select("area_id", "events", reason.alias("reason")).where(F.col("reason").isNotNull())

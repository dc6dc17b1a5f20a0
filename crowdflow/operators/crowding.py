"""Where crowds come from, and when areas will pass their limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdflow.functions.columns import signed_delta
from crowdflow.operators.joins import broadcast_if_small
from crowdflow.operators.occupancy import occupancy_as_of
from crowdflow.operators.thresholds import join_thresholds


def crowding_sources(moves: DataFrame, episodes: DataFrame, newest: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """``(area_id, from_area, moves, share_pct)``: moves into each area while it was crowded, by where they came from.

    A move counts once if its time lies in ``[start_time, end_time)`` of an episode of its ``to_area``. Episodes are cut
    into buckets of time and moves meet only those of their own bucket, so a busy area's moves are spread over many
    tasks and never compared with all its episodes. ``newest``, one row with the latest ``event_time``, bounds episodes
    that have no end yet.
    """
    size = bucket_minutes * 60_000_000

    def bucket(time: str) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(size))

    until = newest.agg(F.max("event_time").alias("_newest"))
    cut = episodes.join(F.broadcast(until)).select(  # one row
        F.col("area_id").alias("_area"), "start_time", "end_time",
        F.explode(F.sequence(bucket("start_time"), F.greatest(bucket("start_time"), F.coalesce(bucket("end_time"), bucket("_newest")))))
        .alias("_bucket"))
    inside = (F.col("route_time") >= F.col("start_time")) & (
        F.col("end_time").isNull() | (F.col("route_time") < F.col("end_time")))
    placed = moves.select("from_area", "to_area", "route_time", bucket("route_time").alias("_at"))
    crowded = placed.join(cut, (F.col("to_area") == F.col("_area")) & (F.col("_at") == F.col("_bucket")) & inside, "left_semi")
    counts = crowded.groupBy(F.col("to_area").alias("area_id"), "from_area").agg(F.count("*").alias("moves"))
    total = F.sum("moves").over(Window.partitionBy("area_id"))
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("moves") / total)


def crowding_countdown(events: DataFrame, thresholds: DataFrame, as_of: str, span_minutes: int = 30) -> DataFrame:
    """Minutes until each area passes its limits if visitors keep arriving as in the last ``span_minutes`` before ``as_of``.

    0 for a limit already passed, null where the area isn't filling up.
    """
    end = F.lit(as_of).cast("timestamp")
    recent = (F.col("event_time") >= end - F.expr(f"INTERVAL {span_minutes} MINUTES")) & (F.col("event_time") < end)
    known = events.where("area_id is not null")
    rate = known.where(recent).groupBy("area_id").agg((F.sum(signed_delta("action")) / F.lit(float(span_minutes))).alias("rate"))
    now = join_thresholds(occupancy_as_of(known, as_of), thresholds).join(rate, "area_id", "left")
    now = now.withColumn("net_per_minute", F.coalesce("rate", F.lit(0.0)))

    def minutes(limit: str) -> Column:
        left = F.col(limit) - F.col("current_visitors")
        return F.when(left < 0, F.lit(0.0)).when(F.col("net_per_minute") > 0, left / F.col("net_per_minute"))

    return now.select("area_id", "current_visitors", "net_per_minute", minutes("warning_threshold").alias("minutes_to_warning"),
                      minutes("alert_threshold").alias("minutes_to_alert"))


def limit_backtest(run: DataFrame, thresholds: DataFrame, newest: DataFrame, percents: tuple[int, ...] = (50, 75, 100, 125, 200)) -> DataFrame:
    """How often and how long each area would have been crowded or red with its limits at each of ``percents``.

    ``run`` holds the events with ``n`` visitors after and ``n_before`` them. A number holds until the area's next event,
    the last one until the latest ``event_time`` of ``newest``. Areas without an event or without both limits have no row.

    Only events that change a state count: one that begins it adds the time left until the end, one that ends it takes
    that time off again. So all percentages come from one aggregate, and no event needs to know the next one.
    """
    limits = broadcast_if_small(thresholds.where("warning_threshold is not null and alert_threshold is not null").select(
        "area_id", F.col("warning_threshold").cast("bigint").alias("_warning"), F.col("alert_threshold").cast("bigint").alias("_alert")))
    latest = newest.agg(F.unix_micros(F.max("event_time")).alias("_latest"))
    known = run.join(limits, "area_id").join(F.broadcast(latest))  # one row
    known = known.withColumn("_left", F.col("_latest") - F.unix_micros("event_time"))

    def crowded(n: Column, percent: int) -> Column:
        return n * 100 > F.col("_warning") * percent

    def red(n: Column, percent: int) -> Column:
        return crowded(n, percent) & (n * 100 > F.col("_alert") * percent)

    now, before = F.col("n"), F.col("n_before")
    sums = []
    for p in percents:
        sums.append(F.count_if(crowded(now, p) & ~crowded(before, p)).alias(f"_episodes_{p}"))
        for name, state in (("crowded", crowded), ("red", red)):
            left = F.when(state(now, p), F.col("_left")).otherwise(-F.col("_left")).cast("decimal(20,0)")
            sums.append(F.sum(F.when(state(now, p) != state(before, p), left)).alias(f"_{name}_{p}"))
    totals = known.groupBy("area_id", "_warning", "_alert").agg(F.max("_left").alias("_whole"), *sums)

    def minutes(name: str, state: Column, percent: int) -> Column:
        # With a limit below zero, an area is in the state before its first event.
        from_start = F.when(state, F.col("_whole")).otherwise(F.lit(0))
        return (F.coalesce(F.col(f"_{name}_{percent}").cast("bigint"), F.lit(0)) + from_start) / F.lit(60_000_000.0)

    zero = F.lit(0).cast("bigint")
    found = F.explode(F.array(*[F.struct(
        F.lit(p).alias("limit_pct"), F.col(f"_episodes_{p}").alias("episodes"),
        minutes("crowded", crowded(zero, p), p).alias("crowded_minutes"),
        minutes("red", red(zero, p), p).alias("red_minutes")) for p in percents]))
    return totals.select("area_id", found.alias("found")).select("area_id", "found.*")

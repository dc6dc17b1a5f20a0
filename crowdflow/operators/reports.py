"""Reports built on stays, moves and events: visit lengths, itineraries,
movement graph, quantiles, distinct visitors, data quality and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdflow.functions.columns import is_entry, is_exit, signed_delta
from crowdflow.operators.sequence import TARGET_ROWS, running_totals, with_next
from crowdflow.session import shared_dir

# So many consecutive arrivals are ordered together.
SEQ_RANGE = 65_536


def avg_stay_by_area(stays: DataFrame) -> DataFrame:
    """Count and mean length of stays per area, in whole minutes and exact seconds."""
    seconds = (F.unix_micros("exit_time") - F.unix_micros("entry_time")) / F.lit(1_000_000.0)
    return stays.groupBy("area_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("stays"),
        F.avg("duration_minutes").cast("double").alias("avg_duration_minutes"),
        F.avg(seconds).cast("double").alias("avg_duration_seconds"),
    )


def visits(stays: DataFrame) -> DataFrame:
    """One row per visit: a user's stays entered on one UTC date."""
    known = stays.where(F.col("user_id").isNotNull())
    return known.groupBy("user_id", F.to_date("entry_time").alias("visit_date")).agg(
        F.min("entry_time").alias("first_entry"),
        F.max("exit_time").alias("last_exit"),
        F.count(F.lit(1)).alias("stops"),
    )


def avg_park_visit(stays: DataFrame) -> DataFrame:
    """Number of visits, mean visit length in minutes and mean stays per visit."""
    v = visits(stays)
    minutes = (F.unix_micros("last_exit") - F.unix_micros("first_entry")) / F.lit(60_000_000.0)
    return v.agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"),
        F.avg(minutes).cast("double").alias("avg_visit_minutes"),
        F.avg("stops").cast("double").alias("avg_stops"),
    )


def visit_paths(stays: DataFrame) -> DataFrame:
    """Each visit's first entry, last exit and areas in (entry, exit, area) order.

    The path is the visit's own output; it is built per visit, so its size is
    that of one user's day.
    """
    known = stays.where(F.col("user_id").isNotNull() & F.col("area_id").isNotNull())
    stops = F.array_sort(F.collect_list(F.struct("entry_time", "exit_time", "area_id")))
    return (known.groupBy("user_id", F.to_date("entry_time").alias("visit_date"))
            .agg(F.min("entry_time").alias("first_entry"), F.max("exit_time").alias("last_exit"),
                 stops.alias("_stops"))
            .select("user_id", "visit_date", "first_entry", "last_exit",
                    F.transform("_stops", lambda s: s["area_id"]).alias("path"),
                    F.size("_stops").cast("int").alias("stops")))


def path_signatures(stays: DataFrame, target_rows: int = TARGET_ROWS) -> DataFrame:
    """One row per visit with an order-sensitive 62-bit signature of its path.

    Each stop's position comes from a running count (split for very long
    visits), and the signature sums position-salted hashes, so equal paths get
    equal signatures without gathering any visit's stops in one place.
    """
    known = (stays.where(F.col("user_id").isNotNull() & F.col("area_id").isNotNull())
             .withColumn("visit_date", F.to_date("entry_time"))
             .withColumn("_one", F.lit(1).cast("bigint"))
             .withColumn("_rid", F.monotonically_increasing_id()))
    pos = running_totals(known, ["user_id", "visit_date"], ["entry_time", "exit_time", "area_id", "_rid"],
                         {"pos": "_one"}, target_rows=target_rows)
    # Hashes reduced to 31 bits so the sums cannot overflow a BIGINT.
    h1 = F.pmod(F.xxhash64("area_id", "pos"), F.lit(2147483647))
    h2 = F.pmod(F.xxhash64(F.lit("path"), "area_id", "pos"), F.lit(2147483647))
    return pos.groupBy("user_id", "visit_date").agg(
        F.sum(h1).alias("sig1"), F.sum(h2).alias("sig2"), F.count(F.lit(1)).alias("stops"))


def top_paths(stays: DataFrame, k: int = 10, target_rows: int = TARGET_ROWS) -> DataFrame:
    """The ``k`` most frequent itineraries of two or more stops, ties by path order.

    Visits are counted per path signature, so no visit's stops are gathered to
    count it; only the paths that can reach the top ``k`` are materialised, from
    one representative visit each.  The stays and the per-path counts are each
    used twice, so both are checkpointed to the shared folder.
    """
    shared_dir(stays.sparkSession)
    known = stays.where(F.col("user_id").isNotNull() & F.col("area_id").isNotNull()).select(
        "user_id", "area_id", "entry_time", "exit_time").checkpoint()
    sigs = path_signatures(known, target_rows).where(F.col("stops") >= 2)
    counted = sigs.groupBy("sig1", "sig2", "stops").agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"),
        F.min(F.struct("user_id", "visit_date")).alias("_rep")).checkpoint()
    # Paths tied with the k-th count must all be compared by their text.
    kth = counted.select("visits").orderBy(F.desc("visits")).limit(k).agg(F.min("visits")).scalar()
    candidates = counted.where(F.col("visits") >= kth).select(
        F.col("_rep.user_id").alias("user_id"), F.col("_rep.visit_date").alias("visit_date"), "visits")
    rep_stays = known.withColumn("visit_date", F.to_date("entry_time")).join(
        candidates, ["user_id", "visit_date"], "left_semi")
    paths = visit_paths(rep_stays).join(candidates, ["user_id", "visit_date"])
    w = Window.orderBy(F.desc("visits"), F.asc("path"))
    return (paths.orderBy(F.desc("visits"), F.asc("path")).limit(k)
            .withColumn("path_rank", F.row_number().over(w).cast("int"))
            .select("path_rank", "path", "visits"))


def route_counts(routes: DataFrame) -> DataFrame:
    """The movement graph: moves and travel time per (from, to) pair."""
    return routes.groupBy("from_area", "to_area").agg(
        F.count(F.lit(1)).cast("bigint").alias("moves"),
        F.avg("travel_time_minutes").cast("double").alias("avg_travel_minutes"),
        F.max("travel_time_minutes").cast("bigint").alias("max_travel_minutes"),
    )


def top_routes(routes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent moves, ties by from then to area (a top-k report)."""
    counts = routes.groupBy("from_area", "to_area").agg(F.count(F.lit(1)).cast("bigint").alias("route_count"))
    top = counts.orderBy(F.desc("route_count"), "from_area", "to_area").limit(k)
    w = Window.orderBy(F.desc("route_count"), "from_area", "to_area")
    return top.select(F.row_number().over(w).cast("int").alias("route_rank"), "from_area", "to_area", "route_count")


def stay_quantiles(stays: DataFrame, qs: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Exact median and 90th percentile of ``duration_minutes`` per non-NULL area.

    The smallest value v with at least q of the area's stays at or below v.
    Stays are first counted per (area, duration), so the ordered step runs on
    one row per distinct duration, not per stay.
    """
    known = stays.where(F.col("area_id").isNotNull())
    per_value = known.groupBy("area_id", "duration_minutes").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("area_id").orderBy("duration_minutes").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("area_id")
    cum = per_value.select("area_id", "duration_minutes",
                           F.sum("_c").over(w).alias("_cum"), F.sum("_c").over(total).alias("_n"))
    exact = [F.lit(q).cast("decimal(10,6)") for q in qs]
    return cum.groupBy("area_id").agg(
        F.max("_n").cast("bigint").alias("stays"),
        F.min(F.when(F.col("_cum") >= exact[0] * F.col("_n"), F.col("duration_minutes"))).cast("bigint").alias("median_minutes"),
        F.min(F.when(F.col("_cum") >= exact[1] * F.col("_n"), F.col("duration_minutes"))).cast("bigint").alias("p90_minutes"),
    )


def stay_quantiles_approx(stays: DataFrame, qs: tuple[float, float] = (0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from mergeable sketches; rank error at most n/accuracy."""
    known = stays.where(F.col("area_id").isNotNull())
    approx = F.percentile_approx("duration_minutes", list(qs), accuracy)
    return known.groupBy("area_id").agg(F.count(F.lit(1)).cast("bigint").alias("stays"), approx.alias("_q")).select(
        "area_id", "stays", F.col("_q")[0].cast("bigint").alias("median_minutes"),
        F.col("_q")[1].cast("bigint").alias("p90_minutes"))


def _entries(events: DataFrame) -> DataFrame:
    return events.where(is_entry("action") & F.col("user_id").isNotNull() & F.col("area_id").isNotNull()).withColumn(
        "visit_date", F.to_date("event_time"))


def daily_unique_visitors(events: DataFrame) -> DataFrame:
    """Exact distinct visitors and entries per area and UTC day.

    Counted in two aggregation steps so each step shuffles partial results only.
    """
    per_user = _entries(events).groupBy("area_id", "visit_date", "user_id").agg(F.count(F.lit(1)).alias("_e"))
    return per_user.groupBy("area_id", "visit_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("visitors"), F.sum("_e").cast("bigint").alias("entries"))


def daily_unique_visitors_approx(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct visitors per area and day from HLL sketches; entries exact.

    Sketches merge, so daily sketches can be stored and combined for any range.
    Below a few hundred distinct values the sketch keeps exact coupons.
    """
    return _entries(events).groupBy("area_id", "visit_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("visitors"),
        F.count(F.lit(1)).cast("bigint").alias("entries"))


def action_quality(events: DataFrame) -> DataFrame:
    """Events per raw action value and how occupancy and traffic treat each value."""
    traffic_col = (F.when(is_entry("action"), F.lit("in_count"))
                   .when(is_exit("action"), F.lit("out_count")))
    return events.groupBy("action").agg(F.count(F.lit(1)).cast("bigint").alias("events")).select(
        "action", "events", signed_delta("action").cast("int").alias("occupancy_delta"),
        traffic_col.alias("traffic_column"))


def late_events(events: DataFrame, delay_ms: int = 5000, target_rows: int = SEQ_RANGE) -> DataFrame:
    """Events more than ``delay_ms`` behind the latest event time of earlier arrivals, once each.

    The mark is a running maximum in arrival (``seq``) order. Each range of ``target_rows`` consecutive ``seq`` is ordered
    for itself, so it holds at most so many events, and starts from the newest time of all earlier ranges. Copies of an
    event change no mark and are removed from the late ones only.
    """
    earlier = (Window.unboundedPreceding, -1)
    newest = F.max("event_time").alias("_newest")
    part, block = F.expr(f"seq div {target_rows}").alias("_range"), F.expr(f"_range div {target_rows}").alias("_block")
    ranges = events.groupBy(part).agg(newest).select("_range", block, "_newest")
    # Ranges are ordered within blocks of as many, and only the few blocks in one piece.
    blocks = ranges.groupBy("_block").agg(F.max("_newest").alias("_newest")).select(
        "_block", F.max("_newest").over(Window.orderBy("_block").rowsBetween(*earlier)).alias("_before"))
    in_block = F.max("_newest").over(Window.partitionBy("_block").orderBy("_range").rowsBetween(*earlier))
    starts = ranges.withColumn("_inside", in_block).join(blocks, "_block").select(
        F.col("_range").alias("_start"), F.greatest("_before", "_inside").alias("_before"))
    in_range = F.max("event_time").over(Window.partitionBy("_range").orderBy("seq").rangeBetween(*earlier))
    marked = events.withColumn("_range", part).withColumn("_inside", in_range).join(starts, F.col("_range") == F.col("_start"))
    lateness = F.unix_micros(F.greatest("_before", "_inside")) - F.unix_micros("event_time")
    return marked.where(lateness > F.lit(delay_ms * 1000)).select(
        "seq", "event_time", "area_id", "action", "user_id",
        F.floor(lateness / F.lit(1000)).cast("bigint").alias("lateness_ms")).distinct()


def route_flow(routes: DataFrame, size: str = "1 hour") -> DataFrame:
    """Moves per (from, to) pair and arrival window, for flow panels and staffing."""
    return (routes.groupBy("from_area", "to_area", F.window("route_time", size).alias("_w"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("moves"),
                 F.avg("travel_time_minutes").cast("double").alias("avg_travel_minutes"))
            .select("from_area", "to_area", F.col("_w.end").alias("window_end"), "moves", "avg_travel_minutes"))


def reader_health(events: DataFrame, double_tap_ms: int = 1000, target_rows: int = TARGET_ROWS,
                  copies: bool = False) -> DataFrame:
    """Per area and UTC day: exact entries and exits, other reads, and double taps.

    A double tap is a read directly followed, for the same badge and area, by a
    read with the same non-NULL action at most ``double_tap_ms`` later; it is
    counted on the day of the first read.  Few exits per entry or many double
    taps point at a failing reader.
    """
    known = events.where(F.col("area_id").isNotNull())
    nxt = with_next(known, ["user_id", "area_id"], ["event_time", "seq"], ["event_time", "action"], "next",
                    target_rows=target_rows, copies=copies)
    gap = F.unix_micros(F.col("next.event_time")) - F.unix_micros("event_time")
    tap = F.col("action").isNotNull() & (F.col("next.action") == F.col("action")) & (gap <= double_tap_ms * 1000)
    entries = F.count_if(is_entry("action")).cast("bigint")
    exits = F.count_if(is_exit("action")).cast("bigint")
    return (nxt.groupBy("area_id", F.to_date("event_time").alias("read_date"))
            .agg(entries.alias("entries"), exits.alias("exits"),
                 F.count_if(~(is_entry("action") | is_exit("action"))).cast("bigint").alias("other_reads"),
                 F.count_if(F.coalesce(tap, F.lit(False))).cast("bigint").alias("double_taps"))
            .withColumn("exit_ratio", F.when(F.col("entries") > 0, F.col("exits") / F.col("entries"))
                        .cast("double")))


def _smallest_covering(stays: DataFrame, keys: list[str], percent: int, name: str) -> DataFrame:
    """Per key the number of stays and the smallest length that at least ``percent`` % of them do not exceed.

    Stays are first counted by length, so only distinct lengths are ordered.
    """
    lengths = stays.groupBy(*keys, "duration_minutes").agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("duration_minutes"))
    total = F.sum("_n").over(Window.partitionBy(*keys))
    ranked = lengths.select(*keys, "duration_minutes", upto.alias("_upto"), total.alias("stays"))
    return ranked.where(F.col("_upto") * 100 >= F.col("stays") * percent).groupBy(*keys).agg(
        F.first("stays").alias("stays"), F.min("duration_minutes").alias(name))


def stay_outliers(stays: DataFrame, factor: float = 2) -> DataFrame:
    """Stays longer than ``factor`` times the 99th percentile of their area: badges left inside, stuck exit readers."""
    shared_dir(stays.sparkSession)
    known = stays.where(F.col("area_id").isNotNull()).checkpoint()  # read twice
    limits = _smallest_covering(known, ["area_id"], 99, "p99_minutes").drop("stays")
    return known.join(limits, "area_id").where(F.col("duration_minutes") > factor * F.col("p99_minutes")).select(
        "user_id", "area_id", "entry_time", "exit_time", "duration_minutes", "p99_minutes")


def stay_length_by_hour(stays: DataFrame) -> DataFrame:
    """Number and median length of stays per area and hour of entry (UTC), over all days."""
    known = stays.where(F.col("area_id").isNotNull()).withColumn("entry_hour", F.hour("entry_time"))
    return _smallest_covering(known, ["area_id", "entry_hour"], 50, "median_minutes")

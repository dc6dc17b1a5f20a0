"""Adjacent-pair matching: stays, moves, orphan exits and open stays.

Per key, in (event_time, seq) order, a pair is two neighbouring events that
meet both conditions.  Rows are strictly adjacent: any event of the key in
between breaks a pair, so actions are never filtered before the pairing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdflow.functions.columns import is_entry, is_exit, whole_minutes
from crowdflow.operators.sequence import TARGET_ROWS, with_next

ORDER = ["event_time", "seq"]


def match_pairs(events: DataFrame, partition_by: list[str], order_by: list[str],
                first: Column, second: Column, measures: list[Column],
                fields: list[str] | None = None, target_rows: int = TARGET_ROWS,
                copies: bool = False) -> DataFrame:
    """One row of ``measures`` per adjacent (a, b) with ``first`` true on a and ``second`` on the pair.

    ``first`` refers to the current row's columns, ``second`` and ``measures``
    may also use ``F.col("next.<field>")`` for b.  ``fields`` lists the columns
    carried from b (all columns by default).  With ``copies``, rows
    that agree in ``order_by`` are copies of one event and count once.
    """
    fields = fields or events.columns
    paired = with_next(events, partition_by, order_by, fields, "next", target_rows=target_rows, copies=copies)
    return paired.where(first & F.coalesce(second, F.lit(False))).select(*measures)


def stay_rule() -> dict:
    """What makes a stay, for ``match_pairs``: an exact ``in`` directly followed by an exact ``out`` of the same user and area."""
    return dict(
        partition_by=["user_id", "area_id"],
        first=is_entry("action"),
        second=is_exit(F.col("next.action")),
        measures=[
            F.col("user_id"), F.col("area_id"),
            F.col("event_time").alias("entry_time"),
            F.col("next.event_time").alias("exit_time"),
            whole_minutes("event_time", F.col("next.event_time")).alias("duration_minutes"),
        ],
        fields=["event_time", "action"])


def route_rule() -> dict:
    """What makes a move, for ``match_pairs``: an exact ``out`` directly followed by the same user's exact ``in`` elsewhere."""
    nxt_area = F.col("next.area_id")
    return dict(
        partition_by=["user_id"],
        first=is_exit("action") & F.col("area_id").isNotNull(),
        second=is_entry(F.col("next.action")) & nxt_area.isNotNull() & (nxt_area != F.col("area_id")),
        measures=[
            F.col("user_id"),
            F.col("area_id").alias("from_area"),
            nxt_area.alias("to_area"),
            F.col("next.event_time").alias("route_time"),
            whole_minutes("event_time", F.col("next.event_time")).alias("travel_time_minutes"),
        ],
        fields=["event_time", "action", "area_id"])


def stays(events: DataFrame, target_rows: int = TARGET_ROWS, copies: bool = False) -> DataFrame:
    """An exact ``in`` directly followed by an exact ``out`` of the same user and area.

    Events in other areas do not break a stay; unmatched events give nothing
    and pairs have no time limit.
    """
    return match_pairs(events, order_by=ORDER, target_rows=target_rows, copies=copies, **stay_rule())


def routes(events: DataFrame, target_rows: int = TARGET_ROWS, copies: bool = False) -> DataFrame:
    """An exact ``out`` directly followed by the same user's exact ``in`` to another area.

    Any event between them breaks the move; a NULL area never makes one.
    """
    return match_pairs(events, order_by=ORDER, target_rows=target_rows, copies=copies, **route_rule())


def unmatched_exits(events: DataFrame, target_rows: int = TARGET_ROWS, copies: bool = False) -> DataFrame:
    """Exact exits whose predecessor of the same user and area is missing or not an exact entry."""
    prev = with_next(events, ["user_id", "area_id"], ORDER, ["action"], "prev",
                     target_rows=target_rows, previous=True, copies=copies)
    closes_stay = F.coalesce(is_entry(F.col("prev.action")), F.lit(False))
    return prev.where(is_exit("action") & ~closes_stay).select("seq", "user_id", "area_id", "event_time")


def open_stays(events: DataFrame, target_rows: int = TARGET_ROWS, copies: bool = False) -> DataFrame:
    """Exact entries that are the last event of their (user, area) sequence."""
    nxt = with_next(events, ["user_id", "area_id"], ORDER, ["seq"], "next", target_rows=target_rows, copies=copies)
    return nxt.where(is_entry("action") & F.col("next").isNull()).select(
        "seq", "user_id", "area_id", F.col("event_time").alias("entry_time"))

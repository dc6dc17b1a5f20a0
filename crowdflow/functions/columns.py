"""Column expressions for the event semantics.

An event adds one visitor only when its action is exactly ``in``; every other
value, including case variants, padded text and NULL, removes one.  Traffic
counts exactly ``in`` and exactly ``out`` and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdflow.functions.constants import (
    DEFAULT_ALERT,
    DEFAULT_WARNING,
    INLINE_LIMITS,
    MESSAGE_PARTS,
    RED,
    YELLOW,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_entry(action: str | Column = "action") -> Column:
    """True only for the exact text ``in``; NULL-safe (NULL gives False)."""
    return F.coalesce(_col(action) == F.lit("in"), F.lit(False))


def is_exit(action: str | Column = "action") -> Column:
    """True only for the exact text ``out``; NULL-safe."""
    return F.coalesce(_col(action) == F.lit("out"), F.lit(False))


def signed_delta(action: str | Column = "action") -> Column:
    """+1 for an exact ``in``, -1 for anything else (NULL included)."""
    return F.when(is_entry(action), F.lit(1)).otherwise(F.lit(-1))


def floored(total: str | Column) -> Column:
    """Occupancy as displayed: the net total floored at zero, as BIGINT."""
    return F.greatest(F.lit(0).cast("bigint"), _col(total).cast("bigint"))


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole minutes between two timestamps, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end)).cast("bigint")


def inline_limit(area: str | Column, which: int) -> Column:
    """Limit from the fixed inline mapping; which=0 for warning, 1 for alert."""
    default = DEFAULT_WARNING if which == 0 else DEFAULT_ALERT
    expr = None
    for name, limits in INLINE_LIMITS.items():
        cond = _col(area) == F.lit(name)
        expr = F.when(cond, F.lit(limits[which])) if expr is None else expr.when(cond, F.lit(limits[which]))
    return expr.otherwise(F.lit(default)).cast("int")


def alert_level(n: str | Column, alert: str | Column) -> Column:
    """Red above the alert limit, otherwise yellow.  Only meaningful for crowded rows."""
    return F.when(_col(n) > _col(alert), F.lit(RED)).otherwise(F.lit(YELLOW))


def level_or_none(n: str | Column, warning: str | Column, alert: str | Column) -> Column:
    """NULL up to the warning limit; above it red if also above the alert limit, else yellow."""
    return F.when(_col(n) > _col(warning), alert_level(n, alert))


def alert_message(
    area: str | Column, n: str | Column, warning: str | Column, alert: str | Column
) -> Column:
    """Alert text naming the level, area, count and the limit of that level."""
    red = _col(n) > _col(alert)
    level = F.when(red, F.lit(RED)).otherwise(F.lit(YELLOW))
    limit = F.when(red, _col(alert)).otherwise(_col(warning))
    p = MESSAGE_PARTS
    return F.concat(
        F.lit(p[0]), level, F.lit(p[1]), _col(area),
        F.lit(p[2]), _col(n).cast("string"),
        F.lit(p[3]), limit.cast("string"), F.lit(p[4]),
    )

"""Differences between a stored table and what it should hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING, SURPLUS, DIFFERENT = "missing", "not_in_history", "different"


def table_differences(expected: DataFrame, stored: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``keys`` and the ``problem`` of every key on which two tables disagree.

    ``missing`` if only ``expected`` has the key, ``not_in_history`` if only ``stored`` has it, ``different`` if any of
    ``values`` differs; a null differs from any value. Keys are unique in each table; rows with a null key are left out.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        return df.where(known).select(*keys, F.struct(*values).alias(name))

    both = side(expected, "expected").join(side(stored, "stored"), keys, "full")
    agree = reduce(lambda a, b: a & b, [F.col(f"expected.{v}").eqNullSafe(F.col(f"stored.{v}")) for v in values])
    problem = (F.when(F.col("stored").isNull(), MISSING).when(F.col("expected").isNull(), SURPLUS).when(~agree, DIFFERENT))
    return both.select(*keys, problem.alias("problem")).where("problem is not null")

"""Keyed merge of fresh rows into a stored table.

The merge keeps stored rows whose key is not touched, replaces the rows of
fresh keys, and drops the keys marked for deletion.  It is an anti join plus a
union, so it is idempotent: merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_keyed(stored: DataFrame, fresh: DataFrame, keys: list[str], delete_col: str | None = None) -> DataFrame:
    """The table after upserting ``fresh`` into ``stored`` by ``keys``.

    With ``delete_col``, fresh rows where it is true delete their key instead.
    Fresh keys must be non-NULL and unique.
    """
    columns = stored.columns
    touched = fresh.select(*keys)
    kept = stored.join(touched, keys, "left_anti")
    upserts = fresh
    if delete_col is not None:
        upserts = fresh.where(~F.col(delete_col))
    return kept.unionByName(upserts.select(*columns))

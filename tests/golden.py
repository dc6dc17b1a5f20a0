"""A small hand-checked event log covering the edge cases of the semantics.

All rows are made up for the tests.  Areas A and B have comfort 0, warning 1
and alert 2; area C has no limits.
"""

from __future__ import annotations

import datetime as dt

from crowdflow import schemas


def t(hms: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-01-01 {hms}")


EVENTS = [
    (1, t("10:00:00.000"), "A", "in", "u1"),
    (2, t("10:00:10.000"), "A", "in", "u2"),
    (3, t("10:00:20.000"), "A", "in", "u2"),
    (4, t("10:00:50.000"), "B", "in", "u3"),
    (5, t("10:00:59.999"), "C", "out", "u4"),
    (6, t("10:01:00.000"), "C", "out", "u4"),
    (7, t("10:01:10.000"), "B", "out", "u3"),
    (8, t("10:02:30.000"), "A", "out", "u1"),
    (9, t("10:02:30.000"), "B", "in", "u1"),
    (10, t("10:03:00.000"), "C", "in", "u4"),
    (11, t("10:03:20.000"), "B", "in", "u2"),
    (12, t("10:04:20.000"), "A", "out", "u2"),
    (13, t("10:05:00.000"), "A", "in", "u3"),
    (14, t("10:05:30.000"), "A", "scan", "u3"),
    (15, t("10:06:00.000"), "A", "out", "u3"),
    (16, t("10:06:30.000"), "B", "out", "u1"),
    (17, t("10:07:00.000"), "B", "in", "u5"),
]

LIMITS = [("A", 0, 1, 2), ("B", 0, 1, 2)]


def events_df(spark, rows=None):
    return spark.createDataFrame(rows or EVENTS, schemas.EVENT)


def limits_df(spark):
    return spark.createDataFrame(LIMITS, schemas.THRESHOLDS)

"""Approximate reports stay within their stated error of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from crowdflow.operators import reports as rp
from crowdflow.plans import batch


def test_distinct_visitors_within_five_percent_and_exact_when_small(spark, sf001):
    exact = {(r.area_id, r.visit_date): (r.visitors, r.entries) for r in batch.daily_unique_visitors(spark, sf001).collect()}
    approx = {(r.area_id, r.visit_date): (r.visitors, r.entries)
              for r in batch.daily_unique_visitors_approx(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for key, (visitors, entries) in exact.items():
        got_visitors, got_entries = approx[key]
        assert got_entries == entries
        if visitors < 100:
            assert got_visitors == visitors, key
        else:
            assert abs(got_visitors - visitors) <= 0.05 * visitors, key


def test_quantile_ranks_within_one_percent(spark, sf001):
    st = batch.stays(spark, sf001).where(F.col("area_id").isNotNull()).select("area_id", "duration_minutes")
    durations = {}
    for r in st.collect():
        durations.setdefault(r.area_id, []).append(r.duration_minutes)
    approx = rp.stay_quantiles_approx(st).collect()
    assert {r.area_id for r in approx} == set(durations)
    for r in approx:
        values = sorted(durations[r.area_id])
        n = len(values)
        assert r.stays == n
        for q, v in ((0.5, r.median_minutes), (0.9, r.p90_minutes)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            slack = max(1.0, 0.01 * n)
            assert any(abs(rank - q * n) <= slack for rank in ranks), (r.area_id, q, v)

"""Physical plans: filters and projections reach the scan, small sides are
broadcast, and no batch job evaluates Python."""

from __future__ import annotations

import pytest

from crowdflow.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_JOBS = ["occupancy", "traffic_per_minute", "current_alerts", "alert_log", "alert_episodes", "stays",
              "routes", "unmatched_exits", "open_stays", "late_events", "peak_occupancy_daily", "visit_paths",
              "top_paths", "stay_quantiles", "decode_gate_messages", "decode_quarantine", "gate_reader_health"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_cut_is_pushed_into_the_scan(spark, sf001):
    plan = plan_of(batch.occupancy_as_of(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(event_time), LessThan(event_time" in scan


def test_occupancy_reads_only_needed_columns(spark, sf001):
    plan = plan_of(batch.occupancy(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<seq:bigint,area_id:string,action:string>" in scan


def test_limits_are_broadcast(spark, sf001):
    plan = plan_of(batch.current_alerts(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(getattr(batch, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_stays_without_hot_keys_need_no_boundary_join(spark, sf001):
    plan = plan_of(batch.stays(spark, sf001))
    assert "SortMergeJoin" not in plan
    assert plan.count("Window [lead") == 1

"""Starts the live jobs that keep the five result tables current from one message stream.

Occupancy per area, per-minute traffic, current alerts, the stays log and the
moves log each run as their own streaming query with their own checkpoint
under ``root``; bad messages go to a quarantine log.  Every query reads the
same source, so they can be stopped and restarted independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crowdflow import schemas
from crowdflow.sinks.logs import KeyedTable
from crowdflow.streaming import jobs


def start_live_jobs(messages: DataFrame, thresholds: DataFrame, root: str,
                    trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Start every live job on the gate message stream ``messages``; returns the queries by name."""
    root = root.rstrip("/")
    events = jobs.gate_events(messages)
    occupancy = KeyedTable(f"{root}/occupancy", ["area_id"], ["area_id", "current_visitors"])
    traffic = KeyedTable(f"{root}/traffic", ["area_id", "window_end"], [f.name for f in schemas.TRAFFIC.fields])
    alerts = KeyedTable(f"{root}/alerts", ["area_id"], [f.name for f in schemas.ALERTS.fields])
    return {
        "quarantine": jobs.start_quarantine(messages, f"{root}/quarantine", f"{root}/_checkpoints/quarantine",
                                            trigger),
        "occupancy": jobs.start_occupancy(events, occupancy, f"{root}/_checkpoints/occupancy", trigger,
                                          dedup=False),
        "traffic": jobs.start_traffic(events, f"{root}/traffic_log", f"{root}/_checkpoints/traffic", trigger,
                                      dedup=False, table=traffic),
        "alerts": jobs.start_alerts(events, thresholds, alerts, f"{root}/_checkpoints/alerts", trigger, dedup=False),
        "stays": jobs.start_stays(events, f"{root}/stays", f"{root}/_checkpoints/stays", trigger,
                                  order=jobs.GATE_ORDER),
        "routes": jobs.start_routes(events, f"{root}/routes", f"{root}/_checkpoints/routes", trigger,
                                    order=jobs.GATE_ORDER),
    }

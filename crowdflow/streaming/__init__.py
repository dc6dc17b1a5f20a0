"""Structured Streaming jobs: live occupancy, traffic, alerts, stays and moves."""

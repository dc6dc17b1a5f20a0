"""Keyed upserts, deletes and exactly-once appends into result tables."""

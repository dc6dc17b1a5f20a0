"""Readers of the event tables, gate message decoding and the wire format."""

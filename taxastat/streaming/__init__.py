"""Structured Streaming jobs that keep per-taxon and per-region statuses current."""

"""Incremental jobs on Structured Streaming with exactly-once keyed outputs."""

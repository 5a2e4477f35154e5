"""Structured Streaming jobs: exactly-once drop ingest, live history and live marts."""

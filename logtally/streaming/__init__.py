"""Structured Streaming jobs: continuous dedup, ingest and daily reports."""

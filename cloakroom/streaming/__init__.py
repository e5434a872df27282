"""Structured Streaming jobs: the ingest pipeline and related continuously updated tables."""

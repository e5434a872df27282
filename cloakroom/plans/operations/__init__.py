"""Ingest monitoring: batch metrics, latency, topic health and baseline models."""

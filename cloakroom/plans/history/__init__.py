"""Audit store history: versions, snapshots and daily time series."""

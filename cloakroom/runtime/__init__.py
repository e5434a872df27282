"""Runtime utilities for all jobs: session setup, shared folders and size estimation."""

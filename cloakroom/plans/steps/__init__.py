"""Each ingest step as a standalone job, for inspecting its output on real data."""

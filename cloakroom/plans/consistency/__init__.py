"""Cross-store consistency checks and repair jobs."""

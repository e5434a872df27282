"""The streaming ingest job and its failure recovery drill."""

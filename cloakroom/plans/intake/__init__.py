"""Message ingestion: decoding, quarantine, identity resolution and backfills."""

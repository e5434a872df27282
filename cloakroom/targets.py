"""Service level objectives (SLOs) for the ingest."""

RECORDS_PER_MINUTE = 1_000_000
RECORD_BYTES = 20_000

# Target latency from ingesting a record to making it queryable.
LATENCY_SECONDS = 2

# A load passes if it is sent within a minute and stored within five seconds of its last send.
LOAD_SECONDS = 60
ACCEPTANCE_SECONDS = 5

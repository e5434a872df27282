"""Table schemas and shared column groups."""

# The natural key of a person, compared by exact match.
IDENTITY_COLUMNS = ["name", "dob"]

# The payload fields provided by the sender.
CONTENT_COLUMNS = [*IDENTITY_COLUMNS, "favorite_color"]

# A patient's records are applied in this order, regardless of arrival order.
RECORD_ORDER = ["ingest_ts", "msg_id"]

# The only columns that analysts may see.
PUBLIC_COLUMNS = ["uuid", "favorite_color"]

# The stages of a logged micro-batch, in order. Each has a `<stage>_ts` column for its end time.
BATCH_STAGES = [
    "keys",
    "lookup",
    "join",
    "filter",
    "assign",
    "registry_write",
    "new_write",
    "known_write",
    "finish",
]

MESSAGES_SCHEMA = (
    "msg_id bigint, topic_partition int, topic_offset bigint, ingest_ts timestamp_ntz, "
    "payload binary"
)
QUARANTINE_SCHEMA = f"{MESSAGES_SCHEMA}, reason string"
REGISTRY_SCHEMA = "name string, dob date, uuid string"
PUBLIC_SCHEMA = "uuid string, favorite_color string"
MASTER_SCHEMA = (
    "msg_id bigint, ingest_ts timestamp_ntz, stored_ts timestamp_ntz, batch_id bigint, "
    "uuid string, name string, dob date, favorite_color string"
)
BATCH_LOG_SCHEMA = (
    "batch_id bigint, start_ts timestamp_ntz, "
    + "".join(f"{stage}_ts timestamp_ntz, " for stage in BATCH_STAGES)
    + "write_errors array<struct<target: string, message: string>>, previews array<string>"
)

STORE_TABLES = ["identity_registry", "master_records", "public_records"]

TABLE_SCHEMAS = {
    "patient_messages": MESSAGES_SCHEMA,
    "identity_registry": REGISTRY_SCHEMA,
    "public_records": PUBLIC_SCHEMA,
    "master_records": MASTER_SCHEMA,
    "batch_log": BATCH_LOG_SCHEMA,
    "sent_records": (
        "sent_id bigint, load_id bigint, sent_ts timestamp_ntz, name string, dob date, "
        "favorite_color string"
    ),
    "preregistrations": "entry_id bigint, name string, dob date, uuid string",
    "access_requests": (
        "request_id bigint, requested_ts timestamp_ntz, requester_id bigint, kind string, "
        "name string, dob date, as_of_ts timestamp_ntz"
    ),
    "reviewed_pairs": (
        "pair_id bigint, name_a string, dob_a date, name_b string, dob_b date, same_person boolean"
    ),
    "color_catalog": "color string, color_family string",
}

SELECT msg_id, ingest_ts, coalesce(octet_length(payload), 0) AS payload_bytes, reason
FROM checked_messages
WHERE reason IS NOT NULL

SELECT uuid, favorite_color
FROM master_records
WHERE stored_ts <= TIMESTAMP '2024-01-15'
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1

SELECT uuid, msg_id, name, dob, favorite_color, ingest_ts AS valid_from
FROM master_records
WHERE ingest_ts <= TIMESTAMP '2024-01-15'
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1

SELECT msg_id, uuid, name, dob, favorite_color,
       row_number() OVER patient AS version_no,
       ingest_ts AS valid_from,
       lead(ingest_ts) OVER patient AS valid_to
FROM (SELECT DISTINCT * FROM master_records)
WINDOW patient AS (PARTITION BY uuid ORDER BY ingest_ts, msg_id)

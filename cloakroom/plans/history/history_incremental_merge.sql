WITH versions AS (
    SELECT msg_id, uuid, favorite_color, ingest_ts, false AS is_new,
           lead(ingest_ts) OVER (PARTITION BY uuid ORDER BY ingest_ts, msg_id) AS old_valid_to
    FROM (SELECT DISTINCT * FROM master_records)
    UNION ALL
    SELECT msg_id, uuid, favorite_color, ingest_ts, true, NULL
    FROM accepted_messages
    JOIN identity_registry USING (name, dob)
    WHERE msg_id NOT IN (SELECT msg_id FROM master_records)
)
SELECT msg_id, uuid, favorite_color,
       ingest_ts AS valid_from,
       lead(ingest_ts) OVER (PARTITION BY uuid ORDER BY ingest_ts, msg_id) AS valid_to,
       CASE WHEN is_new THEN 'inserted'
            WHEN valid_to IS DISTINCT FROM old_valid_to THEN 'shortened'
            ELSE 'unchanged' END AS change_type
FROM versions

WITH settled AS (
    SELECT * FROM master_records WHERE ingest_ts <= TIMESTAMP '2024-01-15'
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1
), seen AS (
    SELECT * FROM master_records WHERE greatest(ingest_ts, stored_ts) <= TIMESTAMP '2024-01-15'
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1
)
SELECT uuid,
       s.msg_id AS seen_msg_id, s.favorite_color AS seen_color,
       f.msg_id AS final_msg_id, f.favorite_color AS final_color,
       f.stored_ts AS revised_ts
FROM settled f
LEFT JOIN seen s USING (uuid)
WHERE s.msg_id IS DISTINCT FROM f.msg_id

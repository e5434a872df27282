WITH earlier AS (
    SELECT * FROM master_records WHERE ingest_ts <= TIMESTAMP '2024-01-15'
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1
), later AS (
    SELECT * FROM master_records WHERE ingest_ts <= TIMESTAMP '2024-01-22'
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1
)
SELECT uuid,
       CASE WHEN e.msg_id IS NULL THEN 'added' ELSE 'changed' END AS change_type,
       e.favorite_color AS old_color,
       l.favorite_color AS new_color
FROM later l
LEFT JOIN earlier e USING (uuid)
WHERE e.msg_id IS NULL OR e.favorite_color IS DISTINCT FROM l.favorite_color

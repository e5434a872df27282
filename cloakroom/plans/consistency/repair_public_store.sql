WITH latest AS (
    SELECT * FROM master_records
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1
)
SELECT uuid, 'inserted' AS change_type, NULL::VARCHAR AS old_color, favorite_color AS new_color
FROM latest ANTI JOIN public_records USING (uuid)
UNION ALL
SELECT uuid, 'updated', p.favorite_color, l.favorite_color
FROM latest l JOIN public_records p USING (uuid)
WHERE l.favorite_color IS DISTINCT FROM p.favorite_color
UNION ALL
SELECT uuid, 'deleted', favorite_color, NULL
FROM public_records ANTI JOIN latest USING (uuid) ANTI JOIN identity_registry USING (uuid)

SELECT uuid,
       CASE WHEN favorite_color IS NULL THEN json_object('uuid', uuid)
            ELSE json_object('uuid', uuid, 'favorite_color', favorite_color)
       END::VARCHAR AS json_text
FROM master_records
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1
ORDER BY uuid
LIMIT 5

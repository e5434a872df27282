SELECT uuid, favorite_color FROM public_records
UNION ALL
SELECT uuid, favorite_color
FROM keyed_messages
WHERE is_new
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1

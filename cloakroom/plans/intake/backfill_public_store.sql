SELECT uuid, favorite_color
FROM keyed_messages
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1

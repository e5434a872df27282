SELECT DISTINCT msg_id, uuid, ingest_ts, favorite_color
FROM master_records
WHERE ('0x' || md5('42|' || uuid)[1:8])::BIGINT < 429496730

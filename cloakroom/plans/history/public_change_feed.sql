WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts, msg_id) AS version_no
    FROM (SELECT DISTINCT msg_id, uuid, ingest_ts, stored_ts, favorite_color FROM master_records)
), effective AS (
    SELECT * FROM numbered
    QUALIFY version_no = max(version_no) OVER (PARTITION BY uuid ORDER BY stored_ts, msg_id)
)
SELECT stored_ts, msg_id, uuid,
       CASE WHEN row_number() OVER storing = 1 THEN 'inserted' ELSE 'updated' END AS change_type,
       lag(favorite_color) OVER storing AS old_color,
       favorite_color AS new_color
FROM effective
WINDOW storing AS (PARTITION BY uuid ORDER BY stored_ts, msg_id)
QUALIFY change_type = 'inserted' OR old_color IS DISTINCT FROM new_color

WITH marked AS (
    SELECT *, ingest_ts > lag(ingest_ts) OVER patient + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM master_records)
    WINDOW patient AS (PARTITION BY uuid ORDER BY ingest_ts, msg_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY uuid ORDER BY ingest_ts, msg_id)
               AS visit
    FROM marked
)
SELECT uuid,
       min(ingest_ts) AS first_ts,
       max(ingest_ts) AS last_ts,
       count(*) AS n_records,
       last(favorite_color ORDER BY ingest_ts, msg_id) AS last_color
FROM numbered
GROUP BY uuid, visit

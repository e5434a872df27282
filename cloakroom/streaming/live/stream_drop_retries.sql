WITH marked AS (
    SELECT *,
           payload IS NULL
               OR coalesce(ingest_ts > lag(ingest_ts) OVER copies + INTERVAL 5 SECOND, true)
               AS is_kept
    FROM (SELECT DISTINCT * FROM patient_messages)
    WINDOW copies AS (PARTITION BY payload ORDER BY ingest_ts, msg_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (is_kept) OVER (PARTITION BY payload ORDER BY ingest_ts, msg_id) AS run
    FROM marked
)
SELECT msg_id, ingest_ts, count(*) OVER (PARTITION BY payload, run) - 1 AS n_retries
FROM numbered
QUALIFY is_kept

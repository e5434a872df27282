WITH versions AS (
    SELECT ingest_ts,
           lead(ingest_ts) OVER (PARTITION BY uuid ORDER BY ingest_ts, msg_id) AS valid_to
    FROM (SELECT DISTINCT msg_id, uuid, ingest_ts FROM master_records)
)
SELECT ingest_ts::DATE AS ingest_date,
       count(*) FILTER (valid_to IS NULL OR valid_to > TIMESTAMP '2024-01-15') AS n_kept,
       count(*) FILTER (valid_to <= TIMESTAMP '2024-01-15') AS n_expired
FROM versions
GROUP BY ALL

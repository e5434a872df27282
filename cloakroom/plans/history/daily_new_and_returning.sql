WITH dated AS (
    SELECT msg_id, uuid, ingest_ts::DATE AS ingest_date,
           min(ingest_ts::DATE) OVER (PARTITION BY uuid) AS first_date
    FROM master_records
)
SELECT ingest_date,
       count(DISTINCT msg_id) AS n_records,
       count(DISTINCT uuid) AS n_patients,
       count(DISTINCT uuid) FILTER (first_date = ingest_date) AS n_new,
       count(DISTINCT uuid) FILTER (first_date < ingest_date) AS n_returning,
       (SELECT count(DISTINCT uuid) FROM dated e WHERE e.ingest_date <= d.ingest_date) AS n_total
FROM dated d
GROUP BY ingest_date

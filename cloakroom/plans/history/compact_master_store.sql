SELECT ingest_ts::DATE AS ingest_date,
       count(DISTINCT msg_id) AS n_records,
       count(DISTINCT uuid) AS n_patients,
       min(msg_id) AS min_msg_id,
       max(msg_id) AS max_msg_id,
       count(*) - count(DISTINCT msg_id) AS n_dropped
FROM master_records
GROUP BY ingest_date

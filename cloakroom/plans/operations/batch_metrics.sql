WITH attempts AS (
    SELECT batch_id,
           count(*) OVER (PARTITION BY batch_id) AS n_attempts,
           (epoch_us(finish_ts) - epoch_us(start_ts)) / 1e6 AS seconds
    FROM (SELECT DISTINCT * FROM batch_log)
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY start_ts DESC) = 1
), records AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY stored_ts, msg_id) AS turn
    FROM (SELECT DISTINCT * FROM master_records)
)
SELECT batch_id,
       coalesce(n_attempts, 0) AS n_attempts,
       seconds,
       count(msg_id) AS n_records,
       count(DISTINCT uuid) AS n_patients,
       count(*) FILTER (turn = 1) AS n_new_ids
FROM attempts
FULL JOIN records USING (batch_id)
GROUP BY ALL

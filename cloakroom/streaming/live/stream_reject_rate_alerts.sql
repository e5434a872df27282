WITH windowed AS (
    SELECT reason,
           time_bucket(INTERVAL 5 MINUTE, ingest_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM checked_messages
)
SELECT window_start,
       count(*) AS n_messages,
       count(reason) AS n_rejected,
       count(*) >= 10 AND 5 * count(reason) >= count(*) AS alert
FROM windowed
GROUP BY window_start

WITH states AS (
    SELECT *,
           CASE WHEN msg_id IN (SELECT msg_id FROM master_records) THEN 'stored'
                WHEN reason IS NOT NULL THEN 'rejected'
                ELSE 'waiting' END AS state
    FROM checked_messages
)
SELECT topic_partition,
       count(*) FILTER (state = 'stored') AS n_stored,
       count(*) FILTER (state = 'rejected') AS n_rejected,
       count(*) FILTER (state = 'waiting') AS n_waiting,
       min(topic_offset) FILTER (state = 'waiting') AS resume_offset,
       min(ingest_ts) FILTER (state = 'waiting') AS waiting_since
FROM states
GROUP BY ALL

WITH placed AS (
    SELECT topic_partition, topic_offset, msg_id, ingest_ts,
           max(ingest_ts) OVER smaller_offsets AS newest_ts,
           max(topic_offset) OVER smaller_offsets AS previous_offset
    FROM patient_messages
    WINDOW smaller_offsets AS (
        PARTITION BY topic_partition ORDER BY topic_offset
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic_partition,
       count(*) AS n_rows,
       count(DISTINCT topic_offset) AS n_offsets,
       min(topic_offset) AS first_offset,
       max(topic_offset) AS last_offset,
       last_offset - first_offset + 1 - n_offsets AS n_missing,
       count(DISTINCT topic_offset) FILTER (topic_offset > previous_offset + 1) AS n_gaps,
       count(DISTINCT msg_id) FILTER (ingest_ts < newest_ts - INTERVAL 2 SECOND) AS n_late
FROM placed
GROUP BY topic_partition

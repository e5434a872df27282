WITH failures AS (
    SELECT DISTINCT batch_id, error.target AS target
    FROM (SELECT batch_id, unnest(write_errors) AS error FROM batch_log)
    WHERE error.target IN ('registry', 'public_new', 'public_known')
)
SELECT batch_id, target,
       count(DISTINCT msg_id) AS n_records,
       count(DISTINCT m.uuid) AS n_patients,
       count(DISTINCT m.uuid) FILTER (if(target = 'registry', r.uuid, p.uuid) IS NULL)
           AS n_still_missing
FROM failures
LEFT JOIN master_records m USING (batch_id)
LEFT JOIN (SELECT DISTINCT uuid FROM identity_registry) r ON r.uuid = m.uuid
LEFT JOIN public_records p ON p.uuid = m.uuid
GROUP BY batch_id, target

WITH issues AS (
    SELECT *, 'blank_name' AS issue FROM identity_registry WHERE trim(name, ' ') = ''
    UNION ALL
    SELECT *, 'untidy_name' FROM identity_registry
    WHERE trim(name, ' ') <> ''
      AND (trim(name, ' ') <> name OR contains(name, '  ') OR regexp_matches(name, '[\x00-\x1F]'))
    UNION ALL
    SELECT *, 'future_dob' FROM identity_registry WHERE dob > DATE '2024-01-31'
    UNION ALL
    SELECT *, 'ancient_dob' FROM identity_registry WHERE dob < DATE '1914-01-31'
)
SELECT name, dob, issue, i.uuid, count(DISTINCT msg_id) AS n_records
FROM issues i
LEFT JOIN master_records USING (name, dob)
GROUP BY ALL

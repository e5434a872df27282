WITH links AS (
    SELECT *,
           count(*) OVER (PARTITION BY name, dob) AS n_ids,
           count(*) OVER (PARTITION BY uuid) AS n_identities
    FROM (SELECT name, dob, uuid FROM identity_registry
          UNION
          SELECT name, dob, uuid FROM master_records)
)
SELECT name, dob, uuid, n_ids, n_identities,
       bool_or(r.uuid IS NOT NULL) AS in_registry,
       count(DISTINCT msg_id) AS n_records
FROM links
LEFT JOIN identity_registry r USING (name, dob, uuid)
LEFT JOIN master_records USING (name, dob, uuid)
WHERE n_ids > 1 OR n_identities > 1
GROUP BY ALL

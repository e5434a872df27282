WITH usable AS (
    SELECT entry_id, r.uuid AS registered_uuid,
           row_number() OVER same_person AS turn,
           lower(first_value(p.uuid) OVER same_person) AS first_uuid
    FROM preregistrations p
    LEFT JOIN identity_registry r USING (name, dob)
    WHERE name IS NOT NULL AND dob IS NOT NULL
      AND regexp_full_match(p.uuid, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    WINDOW same_person AS (PARTITION BY name, dob ORDER BY entry_id)
)
SELECT entry_id,
       CASE WHEN turn IS NULL THEN 'rejected'
            WHEN turn = 1 AND registered_uuid IS NULL THEN 'inserted'
            ELSE 'skipped' END AS outcome,
       coalesce(registered_uuid, first_uuid) AS stored_uuid
FROM preregistrations
LEFT JOIN usable USING (entry_id)

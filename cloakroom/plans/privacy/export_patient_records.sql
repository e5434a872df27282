WITH wanted AS (
    SELECT uuid
    FROM (SELECT name, dob, uuid FROM identity_registry
          UNION
          SELECT name, dob, uuid FROM master_records)
    SEMI JOIN (SELECT * FROM access_requests WHERE kind = 'export') USING (name, dob)
)
SELECT msg_id, uuid, ingest_ts, name, dob, favorite_color,
       row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts, msg_id) AS record_no
FROM (SELECT DISTINCT * FROM master_records)
SEMI JOIN wanted USING (uuid)

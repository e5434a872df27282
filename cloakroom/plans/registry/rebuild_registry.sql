SELECT name, dob, uuid, false AS restored FROM identity_registry
UNION ALL
SELECT name, dob, uuid, true
FROM master_records
ANTI JOIN identity_registry USING (name, dob)
QUALIFY row_number() OVER (PARTITION BY name, dob ORDER BY stored_ts, msg_id) = 1

SELECT name, dob, msg_id AS first_msg_id, ingest_ts AS first_ts,
       count(*) OVER (PARTITION BY name, dob) AS n_messages
FROM accepted_messages
ANTI JOIN identity_registry USING (name, dob)
QUALIFY row_number() OVER (PARTITION BY name, dob ORDER BY ingest_ts, msg_id) = 1

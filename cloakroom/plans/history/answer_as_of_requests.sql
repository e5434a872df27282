SELECT request_id, r.uuid, m.msg_id, m.ingest_ts AS valid_from, m.favorite_color
FROM access_requests
LEFT JOIN identity_registry r USING (name, dob)
LEFT JOIN master_records m ON m.uuid = r.uuid AND m.ingest_ts <= coalesce(as_of_ts, requested_ts)
WHERE kind = 'as_of'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY m.ingest_ts DESC, m.msg_id DESC) = 1

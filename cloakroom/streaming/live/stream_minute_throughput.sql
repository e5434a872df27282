SELECT date_trunc('minute', ingest_ts) AS minute_start,
       count(*) AS n_messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (reason IS NULL) AS n_accepted,
       count(DISTINCT (name, dob)) FILTER (reason IS NULL) AS n_identities
FROM checked_messages
GROUP BY minute_start

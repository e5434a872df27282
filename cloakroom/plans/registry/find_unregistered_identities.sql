SELECT name, dob, count(*) AS n_sent, min(sent_ts) AS first_sent_ts, max(sent_ts) AS last_sent_ts
FROM sent_records
ANTI JOIN identity_registry USING (name, dob)
WHERE name IS NOT NULL AND dob IS NOT NULL
GROUP BY name, dob

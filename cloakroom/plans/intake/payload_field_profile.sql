SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(member.type)
            ELSE 'number' END AS json_type,
       count(*) AS n_messages,
       min(ingest_ts) AS first_ts,
       max(ingest_ts) AS last_ts,
       member.key IN ('name', 'DOB', 'favorite_color') AS expected
FROM checked_messages, json_each(object) AS member
GROUP BY ALL

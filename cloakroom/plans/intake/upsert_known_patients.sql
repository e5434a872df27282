WITH latest AS (
    SELECT uuid, favorite_color
    FROM accepted_messages
    JOIN identity_registry USING (name, dob)
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1
)
SELECT coalesce(l.uuid, p.uuid) AS uuid,
       CASE WHEN l.uuid IS NULL THEN p.favorite_color ELSE l.favorite_color END AS favorite_color,
       CASE WHEN p.uuid IS NULL THEN 'inserted'
            WHEN l.uuid IS NULL THEN 'unchanged'
            WHEN l.favorite_color IS DISTINCT FROM p.favorite_color THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM latest l
FULL JOIN public_records p ON l.uuid = p.uuid

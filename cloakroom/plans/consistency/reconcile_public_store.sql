WITH latest AS (
    SELECT * FROM master_records
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1
), compared AS (
    SELECT CASE WHEN p.uuid IS NULL THEN 'missing'
                WHEN l.uuid IS NULL THEN 'orphan'
                WHEN l.favorite_color IS DISTINCT FROM p.favorite_color THEN 'different'
                ELSE 'matched' END AS status
    FROM latest l
    FULL JOIN public_records p ON l.uuid = p.uuid
)
SELECT s.status, count(c.status) AS n_ids
FROM (VALUES ('matched'), ('different'), ('missing'), ('orphan')) s(status)
LEFT JOIN compared c ON c.status = s.status
GROUP BY s.status

WITH items AS (
    SELECT batch_id, start_ts, generate_subscripts(previews, 1)::INTEGER AS preview_no,
           unnest(previews) AS text
    FROM (SELECT DISTINCT * FROM batch_log)
), objects AS (
    SELECT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
    FROM items
)
SELECT batch_id, start_ts, preview_no,
       CASE WHEN object IS NULL THEN 'unreadable'
            WHEN coalesce(object ->> '$.name', object ->> '$.DOB') IS NOT NULL THEN 'identifying'
            ELSE 'clean' END AS finding,
       object ->> '$.uuid' AS uuid,
       object ->> '$.favorite_color' AS favorite_color
FROM objects

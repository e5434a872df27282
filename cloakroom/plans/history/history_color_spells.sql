WITH marked AS (
    SELECT *,
           row_number() OVER patient = 1
               OR favorite_color IS DISTINCT FROM lag(favorite_color) OVER patient AS is_start
    FROM (SELECT DISTINCT * FROM master_records)
    WINDOW patient AS (PARTITION BY uuid ORDER BY ingest_ts, msg_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (is_start) OVER (PARTITION BY uuid ORDER BY ingest_ts, msg_id)
               AS spell_no
    FROM marked
)
SELECT uuid, spell_no, favorite_color,
       count(*) AS n_records,
       min(ingest_ts) AS valid_from,
       lead(min(ingest_ts)) OVER (PARTITION BY uuid ORDER BY spell_no) AS valid_to
FROM numbered
GROUP BY uuid, spell_no, favorite_color

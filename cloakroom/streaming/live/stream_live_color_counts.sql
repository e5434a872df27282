WITH latest AS (
    SELECT * FROM master_records
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1
)
SELECT favorite_color, count(*) AS n_patients FROM latest GROUP BY favorite_color

WITH days AS (
    SELECT unnest(generate_series(min(ingest_ts)::DATE, max(ingest_ts)::DATE, INTERVAL 1 DAY))::DATE
               AS census_date
    FROM master_records
), held AS (
    SELECT census_date, favorite_color
    FROM days
    JOIN master_records ON ingest_ts::DATE <= census_date
    QUALIFY row_number() OVER (
        PARTITION BY census_date, uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1
)
SELECT census_date, favorite_color, count(*) AS n_patients FROM held GROUP BY ALL

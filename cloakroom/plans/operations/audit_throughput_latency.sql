SELECT date_trunc('minute', ingest_ts) AS minute_start,
       count(*) AS n_records,
       count(*) / 1e6 AS target_share,
       max(delay_us) AS max_delay_us,
       count(*) FILTER (delay_us > 2000000) AS n_over_2s,
       count(*) FILTER (delay_us > 5000000) AS n_over_5s,
       max(delay_us) <= 2000000 AS latency_met
FROM (SELECT DISTINCT *, epoch_us(stored_ts) - epoch_us(ingest_ts) AS delay_us FROM master_records)
GROUP BY minute_start

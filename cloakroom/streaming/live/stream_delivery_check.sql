SELECT sent_id,
       min(epoch_us(stored_ts) - epoch_us(sent_ts)) AS delay_us,
       CASE WHEN delay_us IS NULL THEN 'missing'
            WHEN delay_us <= 2000000 THEN 'on_time'
            ELSE 'slow' END AS status
FROM sent_records s
LEFT JOIN master_records m
  ON m.name = s.name AND m.dob = s.dob AND m.favorite_color IS NOT DISTINCT FROM s.favorite_color
 AND stored_ts BETWEEN sent_ts AND sent_ts + INTERVAL 5 SECOND
GROUP BY sent_id

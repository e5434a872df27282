WITH sent AS (
    SELECT *,
           name IS NOT NULL AND dob IS NOT NULL AND coalesce(length(favorite_color), 0) <= 15
               AS is_valid,
           max(sent_ts) OVER (PARTITION BY load_id) + INTERVAL 5 SECOND AS deadline
    FROM sent_records
), judged AS (
    SELECT *,
           EXISTS (SELECT 1 FROM master_records m
                   WHERE m.name = s.name AND m.dob = s.dob
                     AND m.favorite_color IS NOT DISTINCT FROM s.favorite_color
                     AND m.stored_ts BETWEEN s.sent_ts AND s.deadline) AS is_stored,
           EXISTS (SELECT 1 FROM identity_registry r JOIN public_records USING (uuid)
                   WHERE r.name = s.name AND r.dob = s.dob) AS is_public
    FROM sent s
)
SELECT load_id,
       count(*) AS n_sent,
       count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (is_valid AND is_stored) AS n_stored,
       count(*) FILTER (is_valid AND is_public) AS n_public,
       (epoch_us(max(sent_ts)) - epoch_us(min(sent_ts))) / 1e6 AS send_seconds,
       n_sent >= 1000000 AS full_volume,
       n_stored = n_valid AND n_public = n_valid AND send_seconds <= 60 AS passed
FROM judged
GROUP BY load_id

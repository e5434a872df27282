WITH hits AS (
    SELECT requester_id, requested_ts::DATE AS request_date, uuid,
           min(requested_ts::DATE) OVER (PARTITION BY requester_id, uuid) AS first_date
    FROM access_requests
    LEFT JOIN identity_registry USING (name, dob)
)
SELECT requester_id, request_date,
       count(*) AS n_requests,
       count(*) - count(uuid) AS n_misses,
       count(DISTINCT uuid) AS n_patients,
       count(DISTINCT uuid) FILTER (request_date = first_date) AS n_first_time
FROM hits
GROUP BY requester_id, request_date

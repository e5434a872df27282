SELECT coalesce(reason, 'accepted') AS outcome, count(*) AS n_messages
FROM checked_messages
GROUP BY outcome

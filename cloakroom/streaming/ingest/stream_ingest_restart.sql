SELECT msg_id, 'master' AS store, 1::BIGINT AS n_copies, true AS id_agrees,
       first_value(favorite_color) OVER (PARTITION BY uuid ORDER BY ingest_ts DESC, msg_id DESC)
           AS public_color
FROM keyed_messages
UNION ALL
SELECT msg_id, 'quarantine', 1, NULL, NULL FROM checked_messages WHERE reason IS NOT NULL

WITH quarantine AS (
    SELECT msg_id, name, favorite_color,
           coalesce(dob, CASE WHEN regexp_full_match(dob_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                               AND NOT ends_with(dob_text, '0000')
                              THEN try_strptime(dob_text, '%m/%d/%Y')::DATE END) AS dob
    FROM checked_messages
    WHERE reason IS NOT NULL
), passing AS (
    SELECT msg_id, true AS passes, name, dob, favorite_color, uuid AS known_uuid
    FROM quarantine
    LEFT JOIN identity_registry USING (name, dob)
    WHERE name IS NOT NULL AND dob IS NOT NULL AND coalesce(length(favorite_color), 0) <= 30
)
SELECT msg_id, passes IS NOT NULL AS recovered, p.name, p.dob, p.favorite_color, known_uuid
FROM quarantine
LEFT JOIN passing p USING (msg_id)

WITH newcomers AS (
    SELECT DISTINCT name, dob FROM accepted_messages ANTI JOIN identity_registry USING (name, dob)
), pairs AS (
    SELECT n.name, dob, r.name AS match_name, r.uuid AS match_uuid,
           lower(n.name) AS x, lower(r.name) AS y
    FROM newcomers n
    JOIN identity_registry r USING (dob)
), measured AS (
    -- DuckDB counts edits in bytes, so each code point of a pair is first given a byte of its own.
    SELECT *,
           array_to_string(list_distinct(string_split(x || y, '')), '') AS alphabet,
           array_to_string([chr(i::INTEGER) FOR i IN range(1, 128)], '') AS bytes,
           levenshtein(translate(x, alphabet, bytes), translate(y, alphabet, bytes))::INTEGER
               AS distance
    FROM pairs
)
SELECT name, dob,
       count(match_name) OVER (PARTITION BY name, dob) AS n_candidates,
       match_name, match_uuid, distance
FROM newcomers
LEFT JOIN (SELECT * FROM measured WHERE distance <= 2) USING (name, dob)
QUALIFY row_number() OVER (PARTITION BY name, dob ORDER BY distance, match_name) = 1

WITH pairs AS (
    SELECT a.name AS name_a, a.dob AS dob_a, a.uuid AS uuid_a,
           b.name AS name_b, b.dob AS dob_b, b.uuid AS uuid_b,
           lower(a.name) AS x, lower(b.name) AS y
    FROM identity_registry a
    JOIN identity_registry b ON a.dob = b.dob AND a.uuid < b.uuid
), measured AS (
    -- DuckDB counts edits in bytes, so each code point of a pair is first given a byte of its own.
    SELECT *,
           array_to_string(list_distinct(string_split(x || y, '')), '') AS alphabet,
           array_to_string([chr(i::INTEGER) FOR i IN range(1, 128)], '') AS bytes,
           levenshtein(translate(x, alphabet, bytes), translate(y, alphabet, bytes))::INTEGER
               AS distance
    FROM pairs
)
SELECT name_a, dob_a, uuid_a, name_b, dob_b, uuid_b, distance, 'name' AS reason
FROM measured
WHERE distance <= 2
UNION ALL
SELECT a.name, a.dob, a.uuid, b.name, b.dob, b.uuid, 0, 'dob'
FROM identity_registry a
JOIN identity_registry b
  ON lower(a.name) = lower(b.name) AND strftime(a.dob, '%Y-%d-%m') = strftime(b.dob, '%Y-%m-%d')
WHERE a.uuid < b.uuid AND a.dob <> b.dob

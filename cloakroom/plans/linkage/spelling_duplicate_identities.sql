WITH plain AS (
    -- DuckDB cannot decompose text. Its strip_accents agrees on Latin and Cyrillic letters.
    SELECT *,
           trim(regexp_replace(strip_accents(lower(name)), '[ \t\n\r]+', ' ', 'g'), ' ')
               AS plain_name
    FROM identity_registry
)
SELECT name, dob, uuid, plain_name,
       count(*) OVER spelling AS group_size,
       count(DISTINCT uuid) OVER spelling AS n_ids
FROM plain
WINDOW spelling AS (PARTITION BY plain_name, dob)
QUALIFY group_size > 1

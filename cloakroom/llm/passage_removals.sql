WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_id, doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([sha256(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)])
               AS spelling
    FROM split
), repeated AS (
    SELECT row_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY spelling) < doc_id
), removed AS (
    SELECT DISTINCT row_id, unnest(range(start, start + 50)) AS place FROM repeated
), kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_id)

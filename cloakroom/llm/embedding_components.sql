WITH RECURSIVE numbered AS (
    SELECT row_number() OVER () AS row_id, vec_id, embedding::DOUBLE[] AS given FROM embeddings
), usable AS (
    SELECT row_id, [x FOR x IN given IF isfinite(x)] AS v
    FROM numbered
    WHERE len([x FOR x IN given IF isfinite(x)]) = len(given)
      AND len([x FOR x IN given IF x <> 0]) > 0
), links AS (
    SELECT a.row_id, b.row_id AS other
    FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.row_id <> b.row_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
), reached AS (
    SELECT row_id, vec_id AS reached_id FROM numbered
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (row_id)
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered
JOIN (SELECT row_id, min(reached_id) AS component_id FROM reached GROUP BY row_id) USING (row_id)
LEFT JOIN (SELECT row_id, count(*) AS n_links FROM links GROUP BY row_id) USING (row_id)

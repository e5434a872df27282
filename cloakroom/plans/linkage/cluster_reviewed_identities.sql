WITH RECURSIVE verdicts AS (
    SELECT {'name': name_a, 'dob': dob_a} AS a, {'name': name_b, 'dob': dob_b} AS b, same_person
    FROM reviewed_pairs
), links AS (
    SELECT a, b FROM verdicts WHERE same_person UNION SELECT b, a FROM verdicts WHERE same_person
), reachable(identity, other) AS (
    SELECT a, a FROM (SELECT a FROM verdicts UNION SELECT b FROM verdicts)
    UNION
    SELECT identity, b FROM reachable JOIN links ON a = other
), clusters AS (
    SELECT identity, min(other) AS root, count(*) AS cluster_size FROM reachable GROUP BY identity
), conflicts AS (
    SELECT x.root, count(*) AS n_conflicts
    FROM verdicts
    JOIN clusters x ON x.identity = a
    JOIN clusters y ON y.identity = b
    WHERE NOT same_person AND x.root = y.root
    GROUP BY x.root
)
SELECT c.identity.name AS name, c.identity.dob AS dob,
       c.root.name AS root_name, c.root.dob AS root_dob,
       cluster_size, coalesce(n_conflicts, 0) AS n_conflicts
FROM clusters c
LEFT JOIN conflicts USING (root)

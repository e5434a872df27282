WITH RECURSIVE filed AS (
    SELECT dob::VARCHAR || '|' || name AS identity, uuid FROM identity_registry
    UNION
    SELECT dob::VARCHAR || '|' || name, uuid FROM master_records
), one_way AS (
    SELECT identity AS a, 'id:' || uuid AS b FROM filed
    UNION
    SELECT dob_a::VARCHAR || '|' || name_a, dob_b::VARCHAR || '|' || name_b
    FROM reviewed_pairs WHERE same_person
), links AS (
    SELECT a, b FROM one_way UNION SELECT b, a FROM one_way
), reachable(uuid, node) AS (
    SELECT uuid, 'id:' || uuid FROM filed
    UNION
    SELECT uuid, b FROM reachable JOIN links ON a = node
), mapping AS (
    SELECT uuid, min(node)[4:] AS survivor_uuid, count(*) AS n_ids
    FROM reachable
    WHERE starts_with(node, 'id:')
    GROUP BY uuid
), colors AS (
    SELECT survivor_uuid, favorite_color
    FROM mapping JOIN master_records USING (uuid)
    QUALIFY row_number() OVER (PARTITION BY survivor_uuid ORDER BY ingest_ts DESC, msg_id DESC) = 1
)
SELECT uuid, survivor_uuid, n_ids, favorite_color
FROM mapping
LEFT JOIN colors USING (survivor_uuid)

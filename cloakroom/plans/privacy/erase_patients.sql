WITH erased_ids AS (
    SELECT uuid
    FROM (SELECT name, dob, uuid FROM identity_registry
          UNION
          SELECT name, dob, uuid FROM master_records)
    SEMI JOIN (SELECT * FROM access_requests WHERE kind = 'erase') USING (name, dob)
), held AS (
    SELECT uuid, store, uuid IN (SELECT uuid FROM erased_ids) AS erased
    FROM (SELECT uuid, 'registry' AS store FROM identity_registry
          UNION ALL
          SELECT uuid, 'master' FROM master_records
          UNION ALL
          SELECT uuid, 'public' FROM public_records)
)
SELECT uuid, erased,
       count(*) FILTER (store = 'registry' AND NOT erased) AS n_registry,
       count(*) FILTER (store = 'master' AND NOT erased) AS n_master,
       count(*) FILTER (store = 'public' AND NOT erased) AS n_public
FROM held
GROUP BY uuid, erased

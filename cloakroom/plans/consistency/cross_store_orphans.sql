SELECT uuid,
       uuid IN (SELECT uuid FROM identity_registry) AS in_registry,
       uuid IN (SELECT uuid FROM master_records) AS in_master,
       uuid IN (SELECT uuid FROM public_records) AS in_public
FROM (SELECT uuid FROM master_records UNION SELECT uuid FROM public_records)
WHERE uuid NOT IN (SELECT uuid FROM identity_registry)
   OR uuid NOT IN (SELECT uuid FROM public_records)

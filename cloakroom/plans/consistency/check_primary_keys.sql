WITH appended AS (
    SELECT 'registry' AS store, dob::VARCHAR || '|' || name AS key_text
    FROM accepted_messages ANTI JOIN identity_registry USING (name, dob)
    UNION ALL
    SELECT 'public', uuid FROM accepted_messages JOIN identity_registry USING (name, dob)
    UNION ALL
    SELECT 'public', uuid FROM public_records SEMI JOIN identity_registry USING (uuid)
)
SELECT store, key_text, count(*) AS n_rows FROM appended GROUP BY ALL HAVING count(*) > 1

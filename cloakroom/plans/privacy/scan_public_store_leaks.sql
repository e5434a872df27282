SELECT uuid,
       bool_or(length(word) >= 3 AND contains(lower(favorite_color), word)) AS leaks_name,
       bool_or(contains(favorite_color, dob::VARCHAR)) AS leaks_dob
FROM public_records
JOIN (SELECT uuid, dob, unnest(string_split(lower(name), ' ')) AS word FROM identity_registry)
    USING (uuid)
GROUP BY uuid
HAVING leaks_name OR leaks_dob

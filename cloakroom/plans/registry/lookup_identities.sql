SELECT request_id, r.uuid, p.uuid IS NOT NULL AS in_public, favorite_color
FROM access_requests
LEFT JOIN identity_registry r USING (name, dob)
LEFT JOIN public_records p ON p.uuid = r.uuid
WHERE kind = 'lookup'

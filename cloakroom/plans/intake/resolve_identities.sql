SELECT msg_id, name, dob, favorite_color, uuid, uuid IS NOT NULL AS is_known
FROM accepted_messages
LEFT JOIN identity_registry USING (name, dob)

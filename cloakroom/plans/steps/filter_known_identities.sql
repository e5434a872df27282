SELECT msg_id, name, dob, favorite_color, uuid
FROM accepted_messages
JOIN identity_registry USING (name, dob)

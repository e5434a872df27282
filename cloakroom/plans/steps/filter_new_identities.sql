SELECT msg_id, name, dob, favorite_color
FROM accepted_messages
ANTI JOIN identity_registry USING (name, dob)

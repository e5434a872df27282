SELECT name, dob, uuid
FROM identity_registry
SEMI JOIN sent_records USING (name, dob)

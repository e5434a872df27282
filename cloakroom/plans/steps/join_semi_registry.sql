SELECT name, dob, uuid FROM identity_registry SEMI JOIN accepted_messages USING (name, dob)

SELECT name, dob, uuid FROM identity_registry
UNION
SELECT name, dob, uuid FROM keyed_messages

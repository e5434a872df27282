SELECT DISTINCT name, dob FROM accepted_messages

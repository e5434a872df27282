SELECT DISTINCT name, dob, uuid FROM keyed_messages WHERE is_new

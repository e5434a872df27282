SELECT msg_id, malformed, name, dob_text, dob, favorite_color FROM decoded_messages

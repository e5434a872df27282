SELECT msg_id, name, dob_text, favorite_color FROM decoded_messages

SELECT msg_id, ingest_ts, name, dob, favorite_color, uuid FROM keyed_messages

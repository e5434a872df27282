SELECT msg_id, reason FROM checked_messages

SELECT msg_id, try(decode(payload)) AS text FROM patient_messages

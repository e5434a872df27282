SELECT sent_id,
       json_object('name', name, 'DOB', dob, 'favorite_color', favorite_color)::VARCHAR AS payload
FROM sent_records

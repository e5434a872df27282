SELECT json_object('name', name, 'DOB', dob, 'favorite_color', favorite_color)::VARCHAR AS payload,
       name, dob, favorite_color
FROM sent_records

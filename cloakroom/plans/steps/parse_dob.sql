SELECT dob_text, count(*) AS n_rows, dob FROM decoded_messages GROUP BY dob_text, dob

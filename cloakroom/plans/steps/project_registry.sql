SELECT DISTINCT name, dob, uuid FROM master_records

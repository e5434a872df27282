SELECT uuid, favorite_color FROM (SELECT DISTINCT * FROM master_records)

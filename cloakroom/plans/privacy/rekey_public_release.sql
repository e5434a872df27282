-- 0x5e and 0x34 are the trial key's bytes combined with the two HMAC pads.
SELECT sha256(unhex(repeat('5e', 64)) || unhex(sha256(unhex(repeat('34', 64)) || encode(uuid))))
           AS release_id,
       favorite_color
FROM public_records

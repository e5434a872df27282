WITH message_texts AS (
    SELECT *, try(decode(payload)) AS text FROM patient_messages
), message_objects AS (
    SELECT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
    FROM message_texts
), message_fields AS (
    SELECT *,
           object IS NULL AS malformed,
           json_extract_string(object, '$.name') AS name,
           json_extract_string(object, '$.DOB') AS dob_text,
           json_extract_string(object, '$.favorite_color') AS favorite_color
    FROM message_objects
), decoded_messages AS (
    -- One row per delivery.
    SELECT *,
           CASE WHEN regexp_full_match(dob_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND NOT starts_with(dob_text, '0000')
                THEN try_cast(dob_text AS DATE) END AS dob
    FROM message_fields
), checked_messages AS (
    -- One row per message.
    SELECT DISTINCT *,
           CASE WHEN malformed THEN 'malformed_json'
                WHEN name IS NULL THEN 'missing_name'
                WHEN dob_text IS NULL THEN 'missing_dob'
                WHEN dob IS NULL THEN 'invalid_dob'
                WHEN length(favorite_color) > 15 THEN 'color_too_long' END AS reason
    FROM decoded_messages
), accepted_messages AS (
    SELECT msg_id, ingest_ts, name, dob, favorite_color FROM checked_messages WHERE reason IS NULL
), keyed_messages AS (
    -- Accepted messages under their registered ID, or else under the ID that the trial key gives.
    -- 0x5d and 0x37 are that key's bytes combined with the two HMAC pads.
    SELECT msg_id, ingest_ts, name, dob, favorite_color,
           r.uuid IS NULL AS is_new,
           coalesce(
               r.uuid, concat_ws('-', h[1:8], h[9:12], '8' || h[14:16], '8' || h[18:20], h[21:32])
           ) AS uuid
    FROM (
        SELECT *,
               sha256(unhex(repeat('5d', 64)) || unhex(sha256(
                   unhex(repeat('37', 64)) || encode(dob::VARCHAR || '|' || name)))) AS h
        FROM accepted_messages
    )
    LEFT JOIN identity_registry r USING (name, dob)
)

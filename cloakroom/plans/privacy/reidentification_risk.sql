WITH patients AS (
    SELECT favorite_color, min(dob)::VARCHAR AS born
    FROM public_records JOIN identity_registry USING (uuid)
    GROUP BY uuid, favorite_color
), details(dob_detail, digits) AS (
    VALUES ('day', 10), ('month', 7), ('year', 4), ('decade', 3), ('none', 0)
), classes AS (
    SELECT dob_detail, count(*) AS size
    FROM patients, details
    GROUP BY dob_detail, left(born, digits), favorite_color
)
SELECT dob_detail,
       coalesce(sum(size), 0)::BIGINT AS n_patients,
       count(size) AS n_classes,
       count(*) FILTER (size = 1) AS n_alone,
       coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS n_below_5,
       min(size) AS smallest_class
FROM details
LEFT JOIN classes USING (dob_detail)
GROUP BY dob_detail

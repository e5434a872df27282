WITH patients AS (
    SELECT uuid, favorite_color, year(min(dob))::INTEGER AS born, born // 10 * 10 AS tens
    FROM public_records JOIN identity_registry USING (uuid)
    GROUP BY uuid, favorite_color
), by_year AS (
    SELECT *, count(*) OVER (PARTITION BY born, favorite_color) >= 5 AS year_ok FROM patients
), by_decade AS (
    SELECT *, count(*) OVER (PARTITION BY year_ok, tens, favorite_color) >= 5 AS decade_ok
    FROM by_year
), detailed AS (
    SELECT *,
           CASE WHEN year_ok THEN 'year'
                WHEN decade_ok THEN 'decade'
                WHEN count(*) OVER (PARTITION BY year_ok, decade_ok, favorite_color) >= 5
                    THEN 'color'
                ELSE 'suppressed' END AS detail
    FROM by_decade
)
SELECT uuid, detail,
       CASE detail WHEN 'year' THEN born WHEN 'decade' THEN tens END AS year_from,
       CASE detail WHEN 'year' THEN born WHEN 'decade' THEN tens + 9 END AS year_to,
       CASE WHEN detail <> 'suppressed' THEN favorite_color END AS favorite_color
FROM detailed

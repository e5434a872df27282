WITH colors AS (
    SELECT favorite_color, coalesce(color_family, 'unlisted') AS color_family,
           count(*) AS n_patients
    FROM public_records
    LEFT JOIN color_catalog ON color = favorite_color
    GROUP BY ALL
)
SELECT *,
       (sum(n_patients) OVER (PARTITION BY color_family))::BIGINT AS family_patients,
       n_patients / sum(n_patients) OVER () AS share
FROM colors

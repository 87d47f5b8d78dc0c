WITH
    measured AS MATERIALIZED ${valid_hourly_totals},
    hours AS (SELECT data_ora, avg(total)::DOUBLE AS region_mean FROM measured GROUP BY ALL),
    provinces AS (
        SELECT data_ora, provincia, avg(total)::DOUBLE AS province_mean FROM measured GROUP BY ALL
    ),
    cells AS (
        SELECT id AS id_sensore, provincia, unnest((SELECT list(data_ora) FROM hours)) AS data_ora
        FROM sensori
    )
SELECT
    id_sensore, data_ora, coalesce(total::DOUBLE, province_mean, region_mean) AS mm_pioggia,
    CASE
        WHEN total IS NOT NULL THEN 'measured'
        WHEN province_mean IS NOT NULL THEN 'province'
        ELSE 'region'
    END AS basis
FROM cells
JOIN hours USING (data_ora)
LEFT JOIN provinces USING (data_ora, provincia)
LEFT JOIN measured USING (data_ora, id_sensore)

SELECT
    data_ora, avg(province_mean) AS mm_pioggia, count(*) AS num_provinces,
    sum(gauges)::BIGINT AS num_sensors
FROM (
    SELECT data_ora, provincia, avg(total)::DOUBLE AS province_mean, count(*) AS gauges
    FROM ${valid_hourly_totals}
    WHERE provincia IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL

SELECT
    data, provincia, count(*) AS num_sensors, avg(total)::DOUBLE AS mean_mm,
    max(total)::DOUBLE AS max_mm,
    first(id_sensore ORDER BY total DESC, id_sensore) AS wettest_sensor
FROM ${valid_daily_totals}
WHERE provincia IS NOT NULL
GROUP BY ALL

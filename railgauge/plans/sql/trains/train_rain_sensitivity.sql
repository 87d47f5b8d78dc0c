SELECT
    numero,
    count(*) FILTER (mm_pioggia > 0) AS wet_hours,
    count(*) FILTER (mm_pioggia = 0) AS dry_hours,
    avg(rit) FILTER (mm_pioggia > 0) AS wet_delay,
    avg(rit) FILTER (mm_pioggia = 0) AS dry_delay
FROM ${train_hourly_delay} AS trains
JOIN ${hourly_rainfall} AS rain ON rain.data_ora = trains.data_ora + INTERVAL 1 HOUR
WHERE rit IS NOT NULL AND mm_pioggia >= 0
GROUP BY ALL

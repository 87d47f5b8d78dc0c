SELECT
    dayname(data_ora) AS giorno, hour(data_ora)::INTEGER AS hour_of_day,
    count(*) AS train_hours, avg(rit) AS mean_delay,
    list(rit ORDER BY rit)[(count(*) + 1) // 2] AS median_delay,
    list(rit ORDER BY rit)[(9 * count(*) + 9) // 10] AS p90_delay
FROM ${train_hourly_delay}
WHERE rit IS NOT NULL
GROUP BY ALL

SELECT
    data_ora::DATE AS data, count(*) AS num_hours,
    count(*) FILTER (num_tweets > 0) AS post_hours, count(mm_pioggia) AS rain_hours
FROM ${integrated_hourly}
GROUP BY ALL

SELECT
    CASE
        WHEN mm_pioggia >= 2.5 THEN 'heavy'
        WHEN mm_pioggia > 0 THEN 'light'
        WHEN mm_pioggia = 0 THEN 'dry'
        ELSE 'unknown'
    END AS rain_class,
    hour(data_ora)::INTEGER AS hour_of_day,
    count(*) AS num_hours,
    sum(num_treni)::BIGINT AS train_hours,
    avg(ritardo_medio) AS mean_delay,
    avg(somma_disagio) AS complaints_per_hour,
    sum(somma_disagio) / nullif(sum(num_tweets), 0) AS complaint_share
FROM ${integrated_hourly}
GROUP BY ALL

SELECT
    data_ora + INTERVAL 1 HOUR AS data_ora,
    round(sum(rit) * 100 / count(rit))::BIGINT / 100 AS ritardo_medio,
    sum(rit)::BIGINT AS somma_ritardi,
    count(*) AS num_treni
FROM ${train_hourly_delay}
GROUP BY 1

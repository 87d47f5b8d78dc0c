SELECT
    date_trunc('hour', created_at) AS data_ora, sum(disagio)::BIGINT AS somma_disagio,
    printf('%.2f', sum(disagio) / count(*))::DOUBLE AS media_disagio, count(*) AS num_tweets
FROM tweets
GROUP BY ALL

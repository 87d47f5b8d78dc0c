SELECT
    data_ora, ritardo_medio, somma_ritardi, num_treni,
    coalesce(somma_disagio, 0) AS somma_disagio,
    coalesce(media_disagio, 0) AS media_disagio,
    coalesce(num_tweets, 0) AS num_tweets,
    mm_pioggia
FROM ${hourly_delay}
LEFT JOIN ${hourly_complaints} USING (data_ora)
LEFT JOIN ${hourly_rainfall} USING (data_ora)

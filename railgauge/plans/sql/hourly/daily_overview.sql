SELECT
    data, num_treni, treni_ritardo, coalesce(num_tweets, 0) AS num_tweets,
    coalesce(somma_disagio, 0) AS somma_disagio, mm_pioggia
FROM (
    SELECT data, count(*) AS num_treni, count(*) FILTER (is_late) AS treni_ritardo
    FROM ${train_daily_delay}
    GROUP BY ALL
)
LEFT JOIN (
    SELECT created_at::DATE AS data, count(*) AS num_tweets, sum(disagio)::BIGINT AS somma_disagio
    FROM tweets
    GROUP BY ALL
) USING (data)
LEFT JOIN (
    SELECT data, avg(total)::DOUBLE AS mm_pioggia FROM ${valid_daily_totals} GROUP BY ALL
) USING (data)

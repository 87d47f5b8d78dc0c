SELECT measure, data_ora, point_no, measure_value
FROM (
    SELECT
        data_ora, row_number() OVER (ORDER BY data_ora) - 1 AS point_no,
        unnest([
            'ritardo_medio', 'somma_ritardi', 'num_treni', 'num_tweets', 'somma_disagio',
            'mm_pioggia'
        ]) AS measure,
        unnest([
            ritardo_medio, somma_ritardi, num_treni, num_tweets, somma_disagio, mm_pioggia
        ]) AS measure_value
    FROM ${integrated_hourly}
)

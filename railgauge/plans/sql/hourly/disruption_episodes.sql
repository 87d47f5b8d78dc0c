WITH
    disrupted AS (
        SELECT *
        FROM ${integrated_hourly}
        QUALIFY somma_ritardi > 0
            AND somma_ritardi > 2 * median(somma_ritardi) OVER (PARTITION BY hour(data_ora))
    ),
    numbered AS (
        SELECT *, epoch(data_ora) / 3600 - row_number() OVER (ORDER BY data_ora) AS episode
        FROM disrupted
    )
SELECT
    min(data_ora) AS first_hour, max(data_ora) AS last_hour, count(*) AS num_hours,
    sum(somma_ritardi)::BIGINT AS somma_ritardi, sum(somma_disagio)::BIGINT AS somma_disagio,
    max(ritardo_medio) AS peak_delay, max(mm_pioggia) FILTER (mm_pioggia >= 0) AS peak_rain
FROM numbered
GROUP BY episode

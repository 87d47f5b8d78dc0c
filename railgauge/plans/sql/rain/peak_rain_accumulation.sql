WITH sums AS (
    SELECT
        *,
        sum(valore) OVER (
            PARTITION BY id_sensore, window_hours ORDER BY epoch_us(data_ora)
            RANGE BETWEEN window_hours * 3600000000 - 1 PRECEDING AND CURRENT ROW
        ) AS total
    FROM (SELECT *, unnest([1, 6, 24]) AS window_hours FROM ${valid_readings})
)
SELECT
    id_sensore, window_hours, max(total)::DOUBLE AS peak_mm,
    first(data_ora ORDER BY total DESC, data_ora) AS peak_end
FROM sums
GROUP BY ALL

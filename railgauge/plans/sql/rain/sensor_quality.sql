SELECT
    coalesce(id, id_sensore) AS id_sensore, id IS NOT NULL AS registered, provincia,
    count(data_ora) AS num_rows,
    count(data_ora) - count(DISTINCT data_ora) AS repeated_rows,
    count(data_ora) - count(valore) AS null_values,
    count(*) FILTER (valore < 0) AS negative_values,
    min(data_ora) AS first_reading, max(data_ora) AS last_reading, max(valore) AS max_valore,
    max(nullif(pause, 0)) // 1000000 AS longest_gap_seconds
FROM sensori
FULL JOIN (
    SELECT
        *,
        epoch_us(data_ora)
        - epoch_us(lag(data_ora) OVER (PARTITION BY id_sensore ORDER BY data_ora)) AS pause
    FROM rilevazioni_sensori
) ON id = id_sensore
GROUP BY 1, 2, 3

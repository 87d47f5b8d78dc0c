SELECT data_ora, mm_pioggia, mm_per_reading, num_sensors
FROM ${hourly_rainfall}
JOIN (
    SELECT
        date_trunc('hour', data_ora) AS data_ora,
        round(sum(thousandths) / (100 * count(thousandths)))::BIGINT / 10 AS mm_per_reading,
        count(DISTINCT id_sensore) FILTER (thousandths IS NOT NULL) AS num_sensors
    FROM (
        SELECT id_sensore, data_ora, sum((valore * 1000)::BIGINT) AS thousandths
        FROM rilevazioni_sensori JOIN sensori ON id = id_sensore
        GROUP BY ALL
    )
    GROUP BY 1
) USING (data_ora)

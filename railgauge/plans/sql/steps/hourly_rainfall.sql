-- Whole thousandths are divided, so that a half is exactly a half.
SELECT data_ora, round(sum(thousandths) / (100 * count(thousandths)))::BIGINT / 10 AS mm_pioggia
FROM (
    SELECT date_trunc('hour', data_ora) AS data_ora, sum((valore * 1000)::BIGINT) AS thousandths
    FROM rilevazioni_sensori JOIN sensori ON id = id_sensore
    GROUP BY 1, id_sensore
)
GROUP BY ALL

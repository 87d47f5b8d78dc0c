SELECT id_sensore, provincia, last_reading, silence // 1000000 AS silent_seconds
FROM (
    SELECT
        id AS id_sensore, provincia, max(data_ora) AS last_reading,
        (SELECT epoch_us(max(data_ora)) FROM rilevazioni_sensori) - epoch_us(max(data_ora))
            AS silence
    FROM sensori LEFT JOIN rilevazioni_sensori ON id = id_sensore
    GROUP BY id, provincia
)
WHERE last_reading IS NULL OR silence > 3 * 3600000000

SELECT id_sensore, provincia, data_ora::DATE AS data, sum(valore) AS total
FROM ${valid_readings}
GROUP BY ALL

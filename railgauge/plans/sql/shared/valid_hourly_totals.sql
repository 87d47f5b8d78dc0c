SELECT id_sensore, provincia, date_trunc('hour', data_ora) AS data_ora, sum(valore) AS total
FROM ${valid_readings}
GROUP BY 1, 2, 3

SELECT
    date_trunc('hour', data_ora) AS data_ora, id::VARCHAR AS id_sensore, provincia,
    sum(valore)::DOUBLE AS mm_pioggia
FROM rilevazioni_sensori JOIN sensori ON id = id_sensore
GROUP BY 1, 2, 3

SELECT
    numero,
    arg_min(id_origine, turn) FILTER (id_origine IS NOT NULL) AS id_origine,
    arg_min(ritardo, turn) FILTER (ritardo IS NOT NULL) AS ritardo,
    poll_ts AS data_rilevazione
FROM ${regional_sightings}
WHERE numero IS NOT NULL
GROUP BY poll_ts, numero
HAVING count(*) = count(*) FILTER (codice_cliente = 63)

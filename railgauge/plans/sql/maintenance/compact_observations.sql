SELECT
    numero, min(id_origine) AS id_origine, max(ritardo) AS ritardo, data_rilevazione,
    count(*) AS copies
FROM treni_stazioni
GROUP BY ALL

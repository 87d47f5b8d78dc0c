SELECT data_rilevazione::DATE AS data, count(DISTINCT numero) AS num_treni
FROM treni_stazioni
GROUP BY ALL

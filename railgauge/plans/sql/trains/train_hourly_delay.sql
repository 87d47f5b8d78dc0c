SELECT
    date_trunc('hour', data_rilevazione) AS data_ora, numero, count(*) AS observations,
    round(sum(ritardo) / count(ritardo))::BIGINT AS rit
FROM treni_stazioni
GROUP BY ALL

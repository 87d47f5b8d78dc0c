SELECT
    data_rilevazione::DATE AS data, numero, avg(ritardo) AS rit_medio, max(ritardo) AS rit_max,
    coalesce(avg(ritardo) >= 5 OR max(ritardo) >= 10, false) AS is_late
FROM treni_stazioni
GROUP BY ALL

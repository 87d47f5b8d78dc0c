SELECT
    id_origine, numero, data_rilevazione::DATE AS data,
    sum(ritardo) AS delay_sum, count(ritardo) AS delay_count, max(ritardo) AS rit_max,
    coalesce(avg(ritardo) >= 5 OR max(ritardo) >= 10, false) AS is_late
FROM treni_stazioni
WHERE id_origine IS NOT NULL
GROUP BY ALL

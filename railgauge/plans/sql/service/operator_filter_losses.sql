SELECT
    poll_ts, numero,
    count(*) FILTER (codice_cliente = 63) AS own_sightings,
    count(*) FILTER (codice_cliente IS NULL) AS uncoded_sightings,
    list_sort(list_distinct(list(nullif(codice_cliente, 63)))) AS other_codes
FROM ${regional_sightings}
WHERE numero IS NOT NULL
GROUP BY ALL
HAVING own_sightings BETWEEN 1 AND count(*) - 1

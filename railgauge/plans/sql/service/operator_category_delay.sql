SELECT
    CASE grouping(codice_cliente, categoria)
        WHEN 0 THEN 'category' WHEN 1 THEN 'operator' ELSE 'total'
    END AS grain,
    codice_cliente, categoria, count(*) AS units, count(*) FILTER (delay >= 5) AS late_units,
    avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (
    SELECT poll_ts, numero, codice_cliente, categoria, max(ritardo) AS delay
    FROM ${board_sightings}
    WHERE numero IS NOT NULL AND ritardo IS NOT NULL
    GROUP BY ALL
)
GROUP BY ROLLUP (codice_cliente, categoria)
HAVING count(*) > 0

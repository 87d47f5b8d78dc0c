SELECT
    id_origine, count(*) AS points,
    CASE WHEN count(DISTINCT mm_pioggia) > 1 THEN regr_intercept(delay, mm_pioggia) END
        AS dry_delay,
    CASE WHEN count(DISTINCT mm_pioggia) > 1 THEN regr_slope(delay, mm_pioggia) END
        AS minutes_per_mm
FROM (
    SELECT
        id_origine, numero, date_trunc('hour', data_rilevazione) + INTERVAL 1 HOUR AS data_ora,
        avg(ritardo) AS delay
    FROM treni_stazioni
    WHERE id_origine IS NOT NULL AND ritardo IS NOT NULL
    GROUP BY ALL
)
JOIN ${hourly_rainfall} USING (data_ora)
WHERE mm_pioggia >= 0
GROUP BY ALL
HAVING points >= 30

WITH
    seen AS (
        SELECT DISTINCT
            data_rilevazione::DATE AS data, numero,
            if(isodow(data) >= 6, lower(dayname(data)), 'weekday') AS day_type
        FROM treni_stazioni
    ),
    covered AS (
        SELECT data, day_type, count(*) OVER (PARTITION BY day_type) AS days_covered
        FROM (SELECT DISTINCT data, day_type FROM seen)
    ),
    trains AS (SELECT numero, day_type, count(*) AS days_seen FROM seen GROUP BY ALL)
SELECT data, numero, day_type, days_seen, days_covered
FROM trains JOIN covered USING (day_type) ANTI JOIN seen USING (data, numero)
WHERE days_seen > days_covered / 2

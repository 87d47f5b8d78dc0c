WITH
    calendar AS (
        SELECT day::DATE AS data, if(isodow(day) >= 6, lower(dayname(day)), 'weekday') AS day_type
        FROM (
            SELECT unnest(generate_series(
                min(data_rilevazione)::DATE, max(data_rilevazione)::DATE, INTERVAL 1 DAY
            )) AS day
            FROM treni_stazioni
        )
    ),
    sightings AS (
        SELECT DISTINCT
            data, day_type, numero,
            6 * hour(data_rilevazione) + minute(data_rilevazione) // 10 AS slot
        FROM treni_stazioni JOIN calendar ON data = data_rilevazione::DATE
    ),
    regular AS (
        SELECT numero, day_type
        FROM sightings AS own
        GROUP BY numero, day_type
        HAVING 2 * count(DISTINCT data)
            > (SELECT count(DISTINCT data) FROM sightings WHERE day_type = own.day_type)
    ),
    typical AS (
        SELECT numero, day_type, slot
        FROM (SELECT numero, day_type, slot, count(*) AS days FROM sightings GROUP BY ALL)
        QUALIFY 2 * days > max(days) OVER (PARTITION BY numero, day_type)
    ),
    missing AS (
        SELECT data, numero, 2 * count(is_polled) > count(*) AS was_looked_for
        FROM calendar
        JOIN regular USING (day_type)
        JOIN typical USING (numero, day_type)
        LEFT JOIN (SELECT DISTINCT data, slot, true AS is_polled FROM sightings) USING (data, slot)
        ANTI JOIN sightings USING (data, numero)
        GROUP BY ALL
    )
SELECT
    data, polled_slots, num_treni, count(*) FILTER (was_looked_for) AS cancelled,
    count(*) FILTER (NOT was_looked_for) AS unobservable
FROM (
    SELECT data, count(DISTINCT slot)::INTEGER AS polled_slots, count(DISTINCT numero) AS num_treni
    FROM calendar LEFT JOIN sightings USING (data)
    GROUP BY ALL
)
LEFT JOIN missing USING (data)
GROUP BY ALL

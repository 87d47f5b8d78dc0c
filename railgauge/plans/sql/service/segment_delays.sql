WITH
    sightings AS (
        SELECT numero, poll_ts, stazione_rilevamento AS station, ritardo::BIGINT AS ritardo
        FROM ${board_sightings}
        WHERE codice_cliente = 63 AND numero IS NOT NULL AND station IS NOT NULL
    ),
    journeys AS (
        SELECT numero, poll_ts, count(opens) OVER (PARTITION BY numero ORDER BY poll_ts) AS journey
        FROM (
            SELECT *, if(poll_ts > lag(poll_ts) OVER polls + INTERVAL 1 HOUR, 1, NULL) AS opens
            FROM (SELECT DISTINCT numero, poll_ts FROM sightings)
            WINDOW polls AS (PARTITION BY numero ORDER BY poll_ts)
        )
    ),
    stops AS (
        SELECT
            numero, journey, station, min(poll_ts) AS first_seen, max(poll_ts) AS last_seen,
            last(ritardo ORDER BY poll_ts, ritardo) FILTER (ritardo IS NOT NULL) AS delay
        FROM sightings JOIN journeys USING (numero, poll_ts)
        GROUP BY ALL
    ),
    passages AS (
        SELECT
            lag(station) OVER along AS from_station, station AS to_station,
            delay - lag(delay) OVER along AS gain
        FROM stops
        WINDOW along AS (PARTITION BY numero, journey ORDER BY last_seen, first_seen, station)
    )
SELECT
    from_station, to_station, count(*) AS passages, count(*) FILTER (gain > 0) AS losing_passages,
    sum(gain)::BIGINT AS total_gain, avg(gain) AS mean_gain, max(gain) AS max_gain
FROM passages
WHERE gain IS NOT NULL
GROUP BY ALL

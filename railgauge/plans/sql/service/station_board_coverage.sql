WITH
    boards AS (FROM ${parsed_responses} WHERE endpoint IN ('partenze', 'arrivi')),
    obtained AS (
        SELECT station_id, poll_ts, count(DISTINCT endpoint) AS boards
        FROM boards
        WHERE shape = 'ARRAY'
        GROUP BY ALL
    )
SELECT
    id AS station_id, nome,
    count(*) FILTER (boards = 2) AS complete_polls,
    count(*) FILTER (boards = 1) AS partial_polls,
    (SELECT count(DISTINCT poll_ts) FROM boards) - count(boards) AS missed_polls
FROM ${regional_stations} LEFT JOIN obtained ON obtained.station_id = id
GROUP BY id, nome

WITH RECURSIVE
    routes AS MATERIALIZED ${observed_routes},
    stations AS (SELECT source AS station_id FROM routes UNION SELECT target FROM routes),
    hub AS (SELECT source FROM routes GROUP BY source ORDER BY count(*) DESC, source LIMIT 1),
    walks (station_id, rides) AS (
        SELECT source, 0 FROM hub
        UNION
        SELECT target, rides + 1
        FROM walks JOIN routes ON source = station_id
        WHERE rides < (SELECT count(*) FROM stations)
    )
SELECT station_id, (SELECT source FROM hub) AS hub_id, min(rides) AS rides
FROM stations LEFT JOIN walks USING (station_id)
GROUP BY station_id

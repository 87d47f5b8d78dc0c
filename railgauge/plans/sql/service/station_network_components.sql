WITH RECURSIVE
    routes AS MATERIALIZED ${observed_routes},
    links AS (FROM routes UNION SELECT target, source FROM routes),
    reach (station_id, other) AS (
        SELECT source, source FROM links
        UNION
        SELECT station_id, target FROM reach JOIN links ON source = other
    )
SELECT station_id, min(other) AS component, count(DISTINCT other) AS component_size
FROM reach
GROUP BY ALL

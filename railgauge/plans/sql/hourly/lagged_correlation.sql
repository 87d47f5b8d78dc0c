WITH
    measures AS MATERIALIZED ${hourly_measures},
    cells AS (
        SELECT *, unnest(range(-6, 7))::INTEGER AS lag_hours
        FROM (VALUES ('somma_ritardi', 'somma_disagio'), ('mm_pioggia', 'ritardo_medio'))
            AS pairs (leader, follower)
    ),
    points AS (
        SELECT cells.*, a.measure_value AS x, b.measure_value AS y
        FROM cells
        JOIN measures AS a ON a.measure = leader
        JOIN measures AS b ON b.measure = follower AND b.data_ora = a.data_ora + to_hours(lag_hours)
    )
SELECT
    leader, follower, lag_hours, count(x) AS num_hours,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson
FROM cells LEFT JOIN points USING (leader, follower, lag_hours)
GROUP BY ALL

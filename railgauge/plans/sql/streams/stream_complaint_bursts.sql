SELECT
    window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS posts,
    count(*) FILTER (disagio = 1) AS complaints
FROM (
    SELECT
        disagio,
        time_bucket(INTERVAL 10 MINUTES, created_at) - to_minutes(unnest(range(0, 60, 10)))
            AS window_start
    FROM ${distinct_posts}
)
GROUP BY window_start
HAVING complaints > 4

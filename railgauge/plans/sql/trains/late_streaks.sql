SELECT
    numero, min(data) AS first_day, max(data) AS last_day, count(*) AS late_days,
    max(rit_max) AS max_delay
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY numero ORDER BY data)
        - row_number() OVER (PARTITION BY numero, is_late ORDER BY data) AS streak
    FROM ${train_daily_delay}
)
WHERE is_late
GROUP BY numero, streak
HAVING count(*) >= 3

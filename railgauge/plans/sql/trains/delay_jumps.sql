SELECT
    numero, data_rilevazione, ritardo,
    lag(data_rilevazione) OVER in_order AS previous_at,
    lag(ritardo) OVER in_order AS previous_delay,
    ritardo::BIGINT - previous_delay AS jump
FROM ${compact_observations}
WHERE ritardo IS NOT NULL
WINDOW in_order AS (PARTITION BY numero ORDER BY data_rilevazione)
QUALIFY jump >= 10 AND data_rilevazione <= previous_at + INTERVAL 30 MINUTES

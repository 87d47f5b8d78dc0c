WITH
    polls AS (
        SELECT
            *,
            data_rilevazione - lag(data_rilevazione) OVER in_order > INTERVAL 60 MINUTES AS is_new
        FROM ${compact_observations}
        WINDOW in_order AS (PARTITION BY numero ORDER BY data_rilevazione)
    ),
    numbered AS (
        SELECT
            *, count(*) FILTER (is_new) OVER (PARTITION BY numero ORDER BY data_rilevazione) AS run
        FROM polls
    )
SELECT
    numero, min(data_rilevazione) AS run_start, max(data_rilevazione) AS run_end,
    count(*) AS polls,
    arg_min(ritardo, data_rilevazione) FILTER (ritardo IS NOT NULL) AS first_delay,
    arg_max(ritardo, data_rilevazione) FILTER (ritardo IS NOT NULL) AS last_delay,
    max(ritardo) AS max_delay
FROM numbered
GROUP BY numero, run

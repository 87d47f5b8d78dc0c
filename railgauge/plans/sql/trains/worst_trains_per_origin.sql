SELECT
    id_origine,
    row_number() OVER (
        PARTITION BY id_origine ORDER BY late_days DESC, max_delay DESC, numero
    )::INTEGER AS place,
    numero, late_days, days_seen, max_delay
FROM (
    SELECT
        id_origine, numero, count(*) FILTER (is_late) AS late_days, count(*) AS days_seen,
        max(rit_max) AS max_delay
    FROM ${origin_train_days}
    GROUP BY ALL
)
WHERE late_days > 0
QUALIFY place <= 3

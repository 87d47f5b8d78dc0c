SELECT
    slot + INTERVAL 10 MINUTES AS gap_start,
    lead(slot) OVER (ORDER BY slot) AS gap_end,
    date_diff('minute', gap_start, gap_end) // 10 AS missed_polls,
    trains AS trains_before,
    lead(trains) OVER (ORDER BY slot) AS trains_after
FROM (
    SELECT
        time_bucket(INTERVAL 10 MINUTES, data_rilevazione) AS slot, count(DISTINCT numero) AS trains
    FROM treni_stazioni
    GROUP BY ALL
)
QUALIFY missed_polls > 0

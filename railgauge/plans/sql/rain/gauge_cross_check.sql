WITH
    totals AS ${valid_hourly_totals},
    compared AS (
        SELECT
            own.id_sensore, provincia, data_ora, own.total,
            median(other.total::DECIMAL(30, 4)) AS peer
        FROM totals AS own JOIN totals AS other USING (provincia, data_ora)
        WHERE own.id_sensore <> other.id_sensore
        GROUP BY ALL
    )
SELECT
    id_sensore, provincia, count(*) AS compared_hours,
    sum(total)::DOUBLE AS own_mm, sum(peer)::DOUBLE AS peer_mm,
    own_mm / nullif(peer_mm, 0) AS catch_ratio, max(total - peer)::DOUBLE AS max_excess_mm,
    first(data_ora ORDER BY peer - total, data_ora) AS max_excess_at
FROM compared
GROUP BY id_sensore, provincia

WITH
    wet AS (
        SELECT *, data_ora - lag(data_ora) OVER in_order > INTERVAL 60 MINUTES AS is_new
        FROM ${valid_readings}
        WHERE valore > 0
        WINDOW in_order AS (PARTITION BY id_sensore ORDER BY data_ora)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id_sensore ORDER BY data_ora) AS spell
        FROM wet
    )
SELECT
    id_sensore, min(data_ora) AS spell_start, max(data_ora) AS spell_end, count(*) AS readings,
    sum(valore)::DOUBLE AS total_mm, max(valore)::DOUBLE AS peak_mm
FROM numbered
GROUP BY id_sensore, spell

WITH
    offers AS (
        SELECT id_sensore, data_ora, valore
        FROM ${conform_readings}
        QUALIFY row_number() OVER (
            PARTITION BY id_sensore, data_ora ORDER BY download_ts DESC, valore DESC NULLS LAST
        ) = 1
    ),
    history AS (
        SELECT id_sensore, data_ora, max(valore) AS old_valore, 'update' AS kind
        FROM rilevazioni_sensori
        GROUP BY id_sensore, data_ora
    )
SELECT id_sensore, data_ora, valore, old_valore, coalesce(kind, 'insert') AS change_kind
FROM offers LEFT JOIN history USING (id_sensore, data_ora)
WHERE kind IS NULL OR valore IS DISTINCT FROM old_valore

SELECT
    station_id, data_ora, nome, count(*) AS num_treni,
    round(sum(rit) * 100 / count(rit))::BIGINT / 100 AS ritardo_medio, max(worst) AS max_delay
FROM (
    SELECT
        id AS station_id, date_trunc('hour', poll_ts) AS data_ora, nome, numero,
        round(sum(ritardo) / count(ritardo))::BIGINT AS rit, max(ritardo) AS worst
    FROM ${board_sightings} JOIN stazioni_api ON id = stazione_rilevamento
    WHERE codice_cliente = 63 AND numero IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL

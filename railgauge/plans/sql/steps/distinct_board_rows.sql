SELECT * EXCLUDE (turn)
FROM ${regional_sightings}
QUALIFY turn = min(turn) OVER (
    PARTITION BY
        poll_ts, stazione_rilevamento, categoria, numero, id_origine, origine, destinazione,
        ritardo, codice_cliente
)

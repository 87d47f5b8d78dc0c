-- The board entries whose lookup succeeds, call by call.
WITH calls AS MATERIALIZED ${detail_answers}
SELECT
    entry.endpoint, entry.response_id, entry.entry_no, entry.poll_ts,
    entry.stazione_rilevamento AS station_id, entry.numero, details.categoria, details.origine,
    details.destinazione, details.id_origine, details.id_destinazione, details.ritardo
FROM ${board_sightings} AS entry
LEFT JOIN ${origin_answers} AS searched
    ON searched.poll_ts = entry.poll_ts AND searched.numero = entry.numero
JOIN calls AS attempt
    ON attempt.poll_ts = entry.poll_ts AND attempt.numero = entry.numero
    AND attempt.id_origine = coalesce(entry.id_origine, searched.origin)
JOIN calls AS final
    ON final.poll_ts = entry.poll_ts AND final.numero = entry.numero
    AND final.id_origine = if(attempt.outcome = 'not_found', searched.origin, attempt.id_origine)
JOIN ${train_details} AS details ON details.response_id = final.response_id

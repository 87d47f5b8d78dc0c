WITH
    calls AS MATERIALIZED ${detail_answers},
    tried AS (
        SELECT
            request.*,
            (request.id_origine IS NULL OR attempt.outcome = 'not_found') IS TRUE AS searches,
            if(searches, searched.origin, request.id_origine) AS last_origin,
            searched.outcome AS search_outcome
        FROM train_requests AS request
        LEFT JOIN calls AS attempt USING (poll_ts, numero, id_origine)
        LEFT JOIN ${origin_answers} AS searched USING (poll_ts, numero)
    )
SELECT
    request_id, tried.numero, tried.id_origine AS requested_origin,
    coalesce(if(last_origin IS NULL, search_outcome, final.outcome), 'error') AS outcome,
    categoria, origine, destinazione, details.id_origine, id_destinazione, ritardo,
    orario_partenza, orario_partenza_effettivo
FROM tried
LEFT JOIN calls AS final
    ON final.poll_ts = tried.poll_ts AND final.numero = tried.numero
    AND final.id_origine = last_origin
LEFT JOIN ${train_details} AS details USING (response_id)

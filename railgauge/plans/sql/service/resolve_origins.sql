SELECT
    request_id, poll_ts, numero, coalesce(request.id_origine, searched.origin) AS id_origine,
    if(request.id_origine IS NULL, coalesce(searched.outcome, 'error'), 'given') AS outcome
FROM train_requests AS request LEFT JOIN ${origin_answers} AS searched USING (poll_ts, numero)

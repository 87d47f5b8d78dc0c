-- The last landing of each detail call.
SELECT
    response_id, poll_ts, numero, id_origine,
    CASE
        WHEN shape = 'OBJECT' THEN 'ok'
        WHEN status = 204 THEN 'not_found'
        WHEN status = 403 THEN 'blocked'
        ELSE 'error'
    END AS outcome
FROM ${parsed_responses}
WHERE endpoint = 'andamentoTreno'
QUALIFY row_number() OVER (PARTITION BY poll_ts, numero, id_origine ORDER BY response_id DESC) = 1

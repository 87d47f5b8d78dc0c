-- The last landing of each origin search.
SELECT
    poll_ts, numero, json_value(doc, '$.codLocOrig') ->> '$' AS origin,
    CASE
        WHEN origin IS NOT NULL THEN 'ok'
        WHEN status = 204 THEN 'not_found'
        WHEN status = 403 THEN 'blocked'
        ELSE 'error'
    END AS outcome
FROM ${parsed_responses}
WHERE endpoint = 'cercaNumeroTreno'
QUALIFY row_number() OVER (PARTITION BY poll_ts, numero ORDER BY response_id DESC) = 1

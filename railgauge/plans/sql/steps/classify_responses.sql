SELECT
    * EXCLUDE (body, doc, shape),
    CASE status
        WHEN 200 THEN 'ok' WHEN 204 THEN 'not_found' WHEN 403 THEN 'blocked' ELSE 'error'
    END AS outcome,
    shape = if(endpoint IN ('partenze', 'arrivi'), 'ARRAY', 'OBJECT') AS readable
FROM ${parsed_responses}

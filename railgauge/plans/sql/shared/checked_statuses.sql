-- Every raw line with its status, and the reason if it has none.
SELECT
    *,
    json_value(doc, '$.created_at') ->> '$' AS written_time,
    CASE
        WHEN regexp_full_match(written_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ')
        THEN try_strptime(written_time, '%Y-%m-%dT%H:%M:%SZ')
    END AS created_at,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN (json_value(doc, '$.id_str') ->> '$') IS NULL
            OR (json_value(doc, '$.text') ->> '$') IS NULL OR written_time IS NULL
            THEN 'missing_field'
        WHEN created_at IS NULL THEN 'bad_time'
    END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM status_feed)

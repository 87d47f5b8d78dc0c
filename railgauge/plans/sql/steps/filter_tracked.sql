SELECT
    line_id, received_at, json_value(doc, '$.id_str') ->> '$' AS id_str,
    json_value(doc, '$.text') ->> '$' AS text, created_at
FROM ${checked_statuses}
WHERE reason IS NULL AND contains(lower(text), 'trenord')

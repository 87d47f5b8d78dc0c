-- A number counts only if its JSON text is a whole number.
SELECT
    response_id, entry_no, poll_ts, endpoint, station_id AS stazione_rilevamento,
    json_value(entry, '$.categoria') ->> '$' AS categoria,
    try_cast(regexp_extract((entry -> 'numeroTreno')::VARCHAR, '^-?\d+$') AS BIGINT) AS numero,
    json_value(entry, '$.codOrigine') ->> '$' AS id_origine,
    json_value(entry, '$.origine') ->> '$' AS origine,
    json_value(entry, '$.destinazione') ->> '$' AS destinazione,
    try_cast(regexp_extract((entry -> 'ritardo')::VARCHAR, '^-?\d+$') AS INTEGER) AS ritardo,
    try_cast(regexp_extract((entry -> 'codiceCliente')::VARCHAR, '^-?\d+$') AS INTEGER)
        AS codice_cliente
FROM (
    SELECT
        *,
        unnest(json_extract(doc, '$[*]')) AS entry,
        unnest(range(json_array_length(doc)::BIGINT))::INTEGER AS entry_no
    FROM ${parsed_responses}
    WHERE endpoint IN ('partenze', 'arrivi') AND shape = 'ARRAY'
)
WHERE json_type(entry) = 'OBJECT'

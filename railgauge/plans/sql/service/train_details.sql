SELECT
    response_id, poll_ts, id_origine AS requested_origin,
    json_value(doc, '$.categoria') ->> '$' AS categoria,
    try_cast(regexp_extract((doc -> 'numeroTreno')::VARCHAR, '^-?\d+$') AS BIGINT) AS numero,
    json_value(doc, '$.origine') ->> '$' AS origine,
    json_value(doc, '$.destinazione') ->> '$' AS destinazione,
    json_value(doc, '$.idOrigine') ->> '$' AS id_origine,
    json_value(doc, '$.idDestinazione') ->> '$' AS id_destinazione,
    try_cast(regexp_extract((doc -> 'ritardo')::VARCHAR, '^-?\d+$') AS INTEGER) AS ritardo,
    json_value(doc, '$.compOrarioPartenza') ->> '$' AS orario_partenza,
    json_value(doc, '$.compOrarioPartenzaZeroEffettivo') ->> '$' AS orario_partenza_effettivo
FROM ${parsed_responses}
WHERE endpoint = 'andamentoTreno' AND shape = 'OBJECT'

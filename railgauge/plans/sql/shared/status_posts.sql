-- Every usable status as a post, with the line that it came from.
SELECT
    line_id,
    json_value(doc, '$.id_str') ->> '$' AS id,
    replace(replace(json_value(doc, '$.text') ->> '$', chr(9), ' '), chr(10), '') AS text,
    json_value(doc, '$.user.name') ->> '$' AS user_name,
    json_value(doc, '$.user.screen_name') ->> '$' AS user_screen_name,
    [json_value(tag, '$.text') ->> '$' FOR tag IN json_extract(doc, '$.entities.hashtags[*]')]
        AS hashtags,
    regexp_matches(
        lower(text), 'ritard|guast|cancellazion|cancellat|soppress|fermo|fermi'
    )::INTEGER AS disagio,
    created_at
FROM ${checked_statuses}
WHERE reason IS NULL

-- Every response, with its body as `doc` and the body's JSON type as `shape` if it was answered
-- with well-formed JSON.
SELECT *, coalesce(json_type(doc), 'NONE') AS shape
FROM (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc
    FROM api_responses
)

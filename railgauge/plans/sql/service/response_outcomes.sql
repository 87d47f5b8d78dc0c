SELECT
    poll_ts, endpoint, count(*) AS responses,
    count(*) FILTER (status = 200) AS num_ok,
    count(*) FILTER (status = 204) AS num_not_found,
    count(*) FILTER (status = 403) AS num_blocked,
    count(*) FILTER (status IS NULL OR status NOT IN (200, 204, 403)) AS num_error,
    count(*) FILTER (
        status = 200 AND shape <> if(endpoint IN ('partenze', 'arrivi'), 'ARRAY', 'OBJECT')
    ) AS num_unreadable
FROM ${parsed_responses}
GROUP BY ALL

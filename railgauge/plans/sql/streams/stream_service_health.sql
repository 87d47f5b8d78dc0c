SELECT
    date_trunc('hour', poll_ts) AS data_ora, endpoint,
    sum(responses)::BIGINT AS responses, sum(num_blocked)::BIGINT AS num_blocked,
    sum(num_error)::BIGINT AS num_error,
    sum(num_blocked + num_error) / sum(responses) AS failure_share
FROM ${response_outcomes}
GROUP BY ALL

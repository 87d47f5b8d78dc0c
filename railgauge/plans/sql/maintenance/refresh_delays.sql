WITH
    states AS (
        SELECT numero, id_origine, data_rilevazione AS stored_at, ritardo AS old_ritardo
        FROM treni_stazioni
        WHERE id_origine IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY numero, id_origine ORDER BY data_rilevazione DESC, ritardo DESC NULLS LAST
        ) = 1
    ),
    news AS (
        SELECT response_id, asked.poll_ts, asked.numero, asked.id_origine, details.ritardo
        FROM api_responses AS asked JOIN ${train_details} AS details USING (response_id)
        WHERE details.ritardo IS NOT NULL
    )
SELECT states.*, coalesce(news.ritardo, old_ritardo) AS ritardo, poll_ts AS refreshed_at
FROM states
LEFT JOIN news
    ON news.numero = states.numero AND news.id_origine = states.id_origine AND poll_ts >= stored_at
QUALIFY row_number() OVER (
    PARTITION BY states.numero, states.id_origine ORDER BY poll_ts DESC, response_id DESC
) = 1

SELECT mention.*, data_rilevazione AS observed_at, ritardo
FROM ${train_mentions} AS mention
LEFT JOIN treni_stazioni AS seen
    ON seen.numero = mention.numero AND ritardo IS NOT NULL
    AND data_rilevazione + INTERVAL 1 HOUR BETWEEN created_at - INTERVAL 30 MINUTES AND created_at
QUALIFY row_number() OVER (
    PARTITION BY id, mention.numero ORDER BY data_rilevazione DESC, ritardo DESC
) = 1

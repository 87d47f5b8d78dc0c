SELECT DISTINCT id, numero, data_rilevazione, ritardo, created_at
FROM ${train_mentions} JOIN treni_stazioni USING (numero)
WHERE disagio = 1 AND ritardo >= 5
    AND data_rilevazione + INTERVAL 1 HOUR
        BETWEEN created_at - INTERVAL 30 MINUTES AND created_at + INTERVAL 30 MINUTES

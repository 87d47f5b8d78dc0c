SELECT data_rilevazione::DATE AS data, numero, data_rilevazione AS alert_at, ritardo
FROM treni_stazioni
WHERE ritardo >= 10
QUALIFY row_number() OVER (PARTITION BY data, numero ORDER BY alert_at, ritardo DESC) = 1

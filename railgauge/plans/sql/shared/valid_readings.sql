-- Each registered gauge's greatest value of at least 0 at each time.
SELECT id_sensore, provincia, data_ora, max(valore) AS valore
FROM rilevazioni_sensori JOIN sensori ON id = id_sensore
WHERE valore >= 0
GROUP BY ALL

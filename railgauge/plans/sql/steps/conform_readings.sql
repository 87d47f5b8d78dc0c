SELECT download_ts, idsensore AS id_sensore, data_ora, valore
FROM ${timed_feed}
WHERE idoperatore = 4 AND idsensore IN (SELECT id FROM sensori) AND data_ora IS NOT NULL

SELECT * EXCLUDE (data_ora)
FROM ${timed_feed}
WHERE idoperatore = 4 AND idsensore IN (SELECT id FROM sensori) AND data_ora IS NULL

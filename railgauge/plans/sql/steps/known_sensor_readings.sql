SELECT * FROM sensor_feed WHERE idoperatore = 4 AND idsensore IN (SELECT id FROM sensori)

WITH loaded AS (SELECT DISTINCT download_ts, id_sensore, data_ora FROM ${loaded_readings})
SELECT
    feed.download_ts,
    CASE
        WHEN idoperatore IS DISTINCT FROM 4 THEN 'not_rain'
        WHEN sensori.id IS NULL THEN 'unknown_sensor'
        WHEN feed.data_ora IS NULL THEN 'bad_time'
        WHEN loaded.download_ts = feed.download_ts THEN 'loaded'
        WHEN history.data_ora IS NOT NULL OR loaded.download_ts < feed.download_ts
            THEN 'already_stored'
        ELSE 'lost_late'
    END AS fate,
    count(*) AS num_rows
FROM ${timed_feed} AS feed
LEFT JOIN sensori ON sensori.id = idsensore
LEFT JOIN loaded ON loaded.id_sensore = idsensore AND loaded.data_ora = feed.data_ora
LEFT JOIN (SELECT DISTINCT id_sensore, data_ora FROM rilevazioni_sensori) AS history
    ON history.id_sensore = idsensore AND history.data_ora = feed.data_ora
GROUP BY ALL

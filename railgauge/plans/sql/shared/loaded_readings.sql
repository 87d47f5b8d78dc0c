-- The offered readings that are later than everything stored or downloaded before.
WITH
    offered AS MATERIALIZED ${conform_readings},
    downloads AS (SELECT download_ts, max(data_ora) AS newest FROM offered GROUP BY ALL)
SELECT *
FROM offered
WHERE coalesce(data_ora > (SELECT max(data_ora) FROM rilevazioni_sensori), true)
    AND NOT EXISTS (
        SELECT 1 FROM downloads
        WHERE downloads.download_ts < offered.download_ts AND newest >= offered.data_ora
    )

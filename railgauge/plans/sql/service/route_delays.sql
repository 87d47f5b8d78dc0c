WITH
    trips AS (
        SELECT *
        FROM ${train_details}
        WHERE numero IS NOT NULL AND id_origine IS NOT NULL AND id_destinazione IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY numero, id_origine, id_destinazione, poll_ts::DATE
            ORDER BY poll_ts DESC, response_id DESC
        ) = 1
    ),
    clock AS (
        SELECT printf('%02d:%02d', minutes // 60, minutes % 60) AS written, minutes
        FROM range(1440) AS day (minutes)
    )
SELECT
    id_origine, id_destinazione, count(*) AS trips,
    count(actual.minutes - planned.minutes) AS departed_trips,
    avg((actual.minutes - planned.minutes + 2160) % 1440 - 720) AS mean_departure_delay,
    avg(ritardo) AS mean_last_delay
FROM trips
LEFT JOIN clock AS planned ON planned.written = orario_partenza
LEFT JOIN clock AS actual ON actual.written = orario_partenza_effettivo
GROUP BY ALL

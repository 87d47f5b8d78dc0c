-- Every downloaded row with its time, which is null if it cannot be read.
SELECT
    *,
    CASE
        WHEN regexp_full_match(upper(data), '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d:\d\d [AP]M')
        THEN try_strptime(upper(data), '%d/%m/%Y %I:%M:%S %p')
    END AS data_ora
FROM sensor_feed

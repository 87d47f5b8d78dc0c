-- Every row of the final store, with the time at which its input landed; null if it was there before.
WITH
    observations AS (
        SELECT numero, id_origine, NULL::TIMESTAMP AS landed FROM treni_stazioni
        UNION ALL SELECT numero, id_origine, data_rilevazione FROM ${load_train_snapshots}
    ),
    stored AS (
        SELECT 'treni_stazioni' AS name, landed FROM observations
        UNION ALL SELECT 'train_states', min(coalesce(landed, '-infinity'))
            FROM observations WHERE id_origine IS NOT NULL GROUP BY numero, id_origine
        UNION ALL SELECT 'tweets', NULL FROM tweets
        UNION ALL SELECT 'tweets', received_at FROM ${filter_tracked}
        UNION ALL SELECT 'rilevazioni_sensori', NULL FROM rilevazioni_sensori
        UNION ALL SELECT 'rilevazioni_sensori', download_ts FROM ${loaded_readings}
        UNION ALL SELECT 'sensori', NULL FROM sensori
        UNION ALL SELECT 'stazioni_api', NULL FROM stazioni_api
        UNION ALL SELECT 'stazioni_lombardia', NULL FROM stazioni_lombardia
        UNION ALL SELECT 'rejected_statuses', received_at FROM ${quarantine_bad_statuses}
        UNION ALL SELECT 'rejected_readings', download_ts FROM ${unreadable_readings}
        UNION ALL SELECT 'rejected_boards', poll_ts FROM ${unusable_boards}
    )
SELECT
    table_name,
    count(name) FILTER (landed IS NULL OR landed < '2024-11-05') AS restored_rows,
    count(name) AS final_rows
FROM unnest([
    'treni_stazioni', 'train_states', 'tweets', 'rilevazioni_sensori', 'sensori', 'stazioni_api',
    'stazioni_lombardia', 'rejected_statuses', 'rejected_readings', 'rejected_boards'
]) AS names (table_name)
LEFT JOIN stored ON name = table_name
GROUP BY ALL

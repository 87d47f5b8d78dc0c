-- The hourly table over the extended tables, which take the place of the stored ones.
WITH
    all_observations AS (FROM treni_stazioni UNION ALL FROM ${load_train_snapshots}),
    all_posts AS (FROM tweets UNION ALL FROM ${collect_posts_stream}),
    all_readings AS (FROM rilevazioni_sensori UNION ALL FROM ${load_rain_increment})
SELECT *
FROM (
    WITH
        treni_stazioni AS (FROM all_observations),
        tweets AS (FROM all_posts),
        rilevazioni_sensori AS (FROM all_readings)
    FROM ${integrated_hourly}
)

WITH all_rows AS (
    SELECT 'treni_stazioni' AS table_name, to_json(t) AS content, data_rilevazione AS ts
    FROM treni_stazioni AS t
    UNION ALL SELECT 'tweets', to_json(t), created_at FROM tweets AS t
    UNION ALL SELECT 'rilevazioni_sensori', to_json(t), data_ora FROM rilevazioni_sensori AS t
    UNION ALL SELECT 'sensori', to_json(t), NULL FROM sensori AS t
    UNION ALL SELECT 'stazioni_api', to_json(t), NULL FROM stazioni_api AS t
    UNION ALL SELECT 'stazioni_lombardia', to_json(t), NULL FROM stazioni_lombardia AS t
)
SELECT
    table_name, count(content) AS num_rows, count(DISTINCT content::VARCHAR) AS distinct_rows,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM unnest([
    'treni_stazioni', 'tweets', 'rilevazioni_sensori', 'sensori', 'stazioni_api',
    'stazioni_lombardia'
]) AS names (table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY ALL

WITH marked AS (
    SELECT
        created_at::DATE AS data, count(*) OVER (PARTITION BY data) AS day_posts,
        ['ritard', 'guast', 'cancellazion', 'cancellat', 'soppress', 'fermo', 'fermi'] AS known,
        [stem FOR stem IN known IF contains(lower(text), stem)] AS stems
    FROM ${distinct_posts}
)
SELECT
    data, stem, count(*) AS posts, count(*) FILTER (len(stems) = 1) AS only_stem_posts,
    count(*) / any_value(day_posts) AS post_share
FROM (SELECT *, unnest(stems) AS stem FROM marked)
GROUP BY ALL

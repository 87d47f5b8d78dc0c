SELECT
    data, row_number() OVER (PARTITION BY data ORDER BY posts DESC, tag)::INTEGER AS place,
    tag, posts, complaints
FROM (
    SELECT
        created_at::DATE AS data, tag, count(*) AS posts,
        count(*) FILTER (disagio = 1) AS complaints
    FROM ${post_tags}
    GROUP BY ALL
)
QUALIFY place <= 10

SELECT *, complaints / nullif(sum(complaints) OVER (), 0) AS complaint_share
FROM (
    SELECT
        lower(user_screen_name) AS author,
        last(user_name ORDER BY created_at, id) FILTER (user_name IS NOT NULL) AS user_name,
        count(*) AS posts, count(*) FILTER (disagio = 1) AS complaints,
        count(DISTINCT created_at::DATE) AS active_days,
        min(created_at) AS first_post, max(created_at) AS last_post
    FROM ${distinct_posts}
    WHERE user_screen_name IS NOT NULL
    GROUP BY ALL
)

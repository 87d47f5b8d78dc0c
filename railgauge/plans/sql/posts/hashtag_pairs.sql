WITH tags AS (SELECT *, count(*) OVER (PARTITION BY tag) AS tag_posts FROM ${post_tags})
SELECT
    a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts,
    count(*) FILTER (a.disagio = 1) AS complaints,
    count(*) * (SELECT count(DISTINCT id) FROM tweets) / any_value(a.tag_posts * b.tag_posts)
        AS lift
FROM tags AS a JOIN tags AS b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag

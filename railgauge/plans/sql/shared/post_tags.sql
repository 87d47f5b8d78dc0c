-- Each post's different tags in lower case.
SELECT DISTINCT id, created_at, disagio, lower(written) AS tag
FROM (SELECT *, unnest(hashtags) AS written FROM tweets)
WHERE written IS NOT NULL

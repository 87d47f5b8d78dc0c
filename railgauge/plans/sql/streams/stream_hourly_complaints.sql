-- The hourly complaints, with the different collected posts in the place of the stored ones.
WITH tweets AS (SELECT DISTINCT id, created_at, disagio FROM ${collect_posts_stream})
FROM ${hourly_complaints}

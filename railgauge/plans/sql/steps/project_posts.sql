SELECT * EXCLUDE (line_id) FROM ${status_posts}

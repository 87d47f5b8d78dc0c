SELECT * EXCLUDE (line_id) FROM ${status_posts} SEMI JOIN ${filter_tracked} USING (line_id)

SELECT DISTINCT * FROM tweets

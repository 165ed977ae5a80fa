SELECT user_name, count(*) AS n FROM current_posts WHERE user_name IS NOT NULL
GROUP BY user_name ORDER BY n DESC, user_name LIMIT 10

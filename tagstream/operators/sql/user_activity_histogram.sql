SELECT n_posts, count(*) AS n_users
FROM (SELECT user_name, count(*) AS n_posts FROM current_posts WHERE user_name IS NOT NULL GROUP BY user_name)
GROUP BY n_posts

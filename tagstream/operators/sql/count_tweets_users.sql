SELECT count(*) AS n_tweets, count(DISTINCT user_name) AS n_users FROM current_posts

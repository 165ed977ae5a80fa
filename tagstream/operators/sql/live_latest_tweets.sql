SELECT tweet_key, text, user_name, received_at FROM latest_posts ORDER BY received_at DESC, tweet_key LIMIT 10

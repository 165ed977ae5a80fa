SELECT tweet_key, text, user_name, timezone('UTC', received_at) AS received_at
FROM current_posts ORDER BY received_at DESC, tweet_key LIMIT 10

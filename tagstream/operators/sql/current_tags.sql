SELECT tweet_key, pos, hashtag, timezone('UTC', user_created_at) AS user_created_at,
       timezone('UTC', received_at) AS received_at
FROM current_tags

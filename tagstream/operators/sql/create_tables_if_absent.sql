SELECT tweet_key, hashtags, text, latitude, longitude, timezone('UTC', user_created_at) AS user_created_at,
       user_name, timezone('UTC', received_at) AS received_at, batch_id
FROM stored_posts

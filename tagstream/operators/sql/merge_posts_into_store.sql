SELECT tweet_key, hashtags, text, latitude, longitude, user_created_at, user_name, received_at FROM latest_posts
UNION ALL
SELECT tweet_key, hashtags, text, latitude, longitude, timezone('UTC', user_created_at), user_name,
       timezone('UTC', received_at)
FROM current_posts WHERE tweet_key NOT IN (SELECT tweet_key FROM latest_posts)

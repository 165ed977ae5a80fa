SELECT hashtag, timezone('UTC', min(received_at)) AS first_received_at,
       arg_min(tweet_key, (received_at, tweet_key)) AS first_tweet_key, count(*) AS n
FROM current_tags GROUP BY hashtag

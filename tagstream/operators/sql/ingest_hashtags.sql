SELECT tweet_key, pos, hashtag, user_created_at, received_at FROM (
  SELECT tweet_key, CAST(i AS INTEGER) AS pos, hashtags[i + 1] AS hashtag, user_created_at, received_at
  FROM (SELECT *, unnest(range(len(hashtags))) AS i FROM latest_posts))
WHERE hashtag <> 'null'

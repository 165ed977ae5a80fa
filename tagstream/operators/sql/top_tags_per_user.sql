SELECT user_name, rank, hashtag, n FROM (
  SELECT user_name, hashtag, n,
         CAST(row_number() OVER (PARTITION BY user_name ORDER BY n DESC, hashtag) AS INTEGER) AS rank
  FROM (SELECT p.user_name, t.hashtag, count(*) AS n
        FROM current_posts p JOIN current_tags t ON p.tweet_key = t.tweet_key
        WHERE p.user_name IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3

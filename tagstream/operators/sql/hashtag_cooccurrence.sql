, sets AS (SELECT DISTINCT tweet_key, hashtag FROM current_tags)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS n_posts
FROM sets a JOIN sets b ON a.tweet_key = b.tweet_key AND a.hashtag < b.hashtag
GROUP BY 1, 2

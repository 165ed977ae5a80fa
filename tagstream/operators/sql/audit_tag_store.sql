WITH wanted AS (
  SELECT tweet_key, batch_id, (i - 1)::INT AS pos, hashtags[i] AS hashtag, user_created_at, received_at, true AS is_wanted
  FROM stored_posts, unnest(range(1, len(hashtags) + 1)) AS r(i)
  WHERE hashtags[i] IS NOT NULL AND hashtags[i] NOT IN ('', 'null')
), compared AS (
  SELECT tweet_key, batch_id, pos, count(is_found) AS n_rows, bool_or(is_wanted) AS is_wanted,
         bool_or((t.hashtag, t.user_created_at, t.received_at) IS DISTINCT FROM
                 (w.hashtag, w.user_created_at, w.received_at)) AS differs
  FROM (SELECT *, true AS is_found FROM stored_tags) t FULL JOIN wanted w USING (tweet_key, batch_id, pos)
  GROUP BY tweet_key, batch_id, pos
), judged AS (
  SELECT tweet_key, batch_id, pos,
         CASE WHEN NOT EXISTS (FROM stored_posts p WHERE p.tweet_key = c.tweet_key AND p.batch_id = c.batch_id) THEN 'no_post'
              WHEN is_wanted IS NULL THEN 'unexpected' WHEN n_rows = 0 THEN 'missing'
              WHEN differs THEN 'different' WHEN n_rows > 1 THEN 'repeated' END AS issue, n_rows
  FROM compared c
)
SELECT * FROM judged WHERE issue IS NOT NULL

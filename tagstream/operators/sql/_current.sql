-- Shared prefix: current post versions (highest batch_id) and their tag rows.
WITH current_posts AS (
  SELECT * FROM stored_posts
  QUALIFY row_number() OVER (PARTITION BY tweet_key ORDER BY batch_id DESC) = 1
), current_tags AS (
  SELECT DISTINCT ON (t.tweet_key, t.pos) t.tweet_key, t.pos, t.hashtag, t.user_created_at, t.received_at
  FROM stored_tags t JOIN current_posts p ON t.tweet_key = p.tweet_key AND t.batch_id = p.batch_id
)

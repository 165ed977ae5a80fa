-- Shared suffix of the decoded prefix: each key's earliest valid record.
, earliest_posts AS (
  SELECT * FROM valid_posts
  QUALIFY row_number() OVER (PARTITION BY tweet_key
                             ORDER BY source_ts, source_offset, source_topic, source_partition) = 1
), earliest_tags AS (
  SELECT tweet_key, received_at, unnest(hashtags) AS hashtag FROM earliest_posts
)

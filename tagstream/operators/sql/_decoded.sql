-- Shared prefix: post-topic records split into fields, checked, and decoded.
WITH split_records AS (
  SELECT *, string_split(value, 'º¿') AS raw
  FROM messages WHERE topic IN ('social.posts', 'social.posts.retry')
), repaired AS (
  SELECT *, CASE WHEN len(raw) = 9 AND raw[5] = '' AND raw[6] = '' AND raw[7] = '' AND raw[8] = ''
                 THEN [raw[1], raw[2], raw[3], raw[4], '', '', raw[9]] ELSE raw END AS f
  FROM split_records
), checked AS (
  SELECT *, CASE
    WHEN key IS NULL THEN 'null_key'
    WHEN value IS NULL THEN 'null_value'
    WHEN len(f) <> 7 THEN 'field_count'
    WHEN NOT regexp_full_match(f[7], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      OR try_strptime(f[7], '%Y-%m-%d %H:%M:%S') IS NULL
      OR (f[5] <> '' AND (NOT regexp_full_match(f[5], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                          OR try_strptime(f[5], '%Y-%m-%d %H:%M:%S') IS NULL)) THEN 'bad_timestamp'
    WHEN (f[3] <> '' AND NOT regexp_full_match(f[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
      OR (f[4] <> '' AND NOT regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'bad_coordinate'
  END AS reason
  FROM repaired
), valid_posts AS (
  SELECT key AS tweet_key,
         list_filter(string_split(f[1], ' '), lambda x: x <> '') AS hashtags,
         f[2] AS text,
         CASE WHEN f[3] <> '' THEN CAST(f[3] AS DOUBLE) END AS latitude,
         CASE WHEN f[4] <> '' THEN CAST(f[4] AS DOUBLE) END AS longitude,
         CASE WHEN f[5] <> '' THEN strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS user_created_at,
         NULLIF(f[6], '') AS user_name,
         strptime(f[7], '%Y-%m-%d %H:%M:%S') AS received_at,
         timestamp AS source_ts, "offset" AS source_offset, topic AS source_topic, "partition" AS source_partition
  FROM checked WHERE reason IS NULL
), latest_posts AS (
  SELECT * FROM valid_posts
  QUALIFY row_number() OVER (PARTITION BY tweet_key
                             ORDER BY source_ts DESC, source_offset DESC, source_topic DESC, source_partition DESC) = 1
)

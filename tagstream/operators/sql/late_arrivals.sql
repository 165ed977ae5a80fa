SELECT DISTINCT source_topic AS topic, source_partition AS "partition", source_offset AS "offset", tweet_key AS key,
       received_at, CAST(floor((epoch_us(source_ts) - epoch_us(received_at)) / 1e6) AS BIGINT) AS lag_seconds
FROM valid_posts WHERE epoch_us(source_ts) - epoch_us(received_at) > CAST(3600000000 AS BIGINT)

WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", timestamp
  FROM messages WHERE topic IN ('social.posts', 'social.posts.retry')
)
SELECT date_trunc('minute', timezone('UTC', timestamp)) AS minute_start, count(*) AS n_records
FROM records GROUP BY 1 ORDER BY n_records DESC, minute_start LIMIT 10

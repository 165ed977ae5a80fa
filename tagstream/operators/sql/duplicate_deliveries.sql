WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value
  FROM messages WHERE topic IN ('social.posts', 'social.posts.retry') AND key IS NOT NULL
)
SELECT key, count(*) AS n_records, count(DISTINCT value) AS n_values, count(DISTINCT topic) AS n_topics
FROM records GROUP BY key HAVING count(*) >= 2

, windows AS (
  SELECT date_trunc('hour', received_at) - to_hours(CAST(b AS BIGINT)) AS window_start, tag AS hashtag
  FROM (SELECT received_at, unnest(hashtags) AS tag FROM latest_posts), range(6) AS r(b) WHERE tag <> 'null'
), counted AS (
  SELECT window_start, hashtag, count(*) AS n FROM windows GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, rank, hashtag, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag) AS INTEGER) AS rank
  FROM counted)
WHERE rank <= 10

, daily AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, hashtag, count(*) AS n
  FROM current_tags GROUP BY 1, 2
), scored AS (
  SELECT d.received_date, d.hashtag, d.n AS n_today, coalesce(p.n, 0) AS n_previous,
         (d.n + 1) / (coalesce(p.n, 0) + 1) AS growth
  FROM daily d LEFT JOIN daily p ON p.hashtag = d.hashtag AND p.received_date = d.received_date - 1
  WHERE d.n >= 3 AND d.received_date - 1 >= (SELECT min(received_date) FROM daily)
)
SELECT received_date, hashtag, n_today, n_previous, CAST(growth AS DOUBLE) AS growth FROM scored
QUALIFY row_number() OVER (PARTITION BY received_date ORDER BY growth DESC, n_today DESC, hashtag) <= 5

SELECT received_date, rank, hashtag, n FROM (
  SELECT received_date, hashtag, n,
         CAST(row_number() OVER (PARTITION BY received_date ORDER BY n DESC, hashtag) AS INTEGER) AS rank
  FROM (SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, hashtag, count(*) AS n
        FROM current_tags GROUP BY 1, 2))
WHERE rank <= 5

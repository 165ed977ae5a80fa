SELECT date_trunc('hour', received_at) AS window_start, hashtag, count(*) AS n
FROM earliest_tags WHERE hashtag NOT IN ('', 'null') GROUP BY 1, 2

SELECT hashtag, count(*) AS total FROM earliest_tags WHERE hashtag NOT IN ('', 'null')
GROUP BY hashtag ORDER BY total DESC, hashtag LIMIT 10

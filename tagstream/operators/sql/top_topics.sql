SELECT hashtag, count(*) AS n FROM current_tags GROUP BY hashtag ORDER BY n DESC, hashtag LIMIT 10

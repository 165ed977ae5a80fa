SELECT lower(hashtag) AS hashtag, count(*) AS n FROM current_tags GROUP BY 1 ORDER BY n DESC, hashtag LIMIT 10

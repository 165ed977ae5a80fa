SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, count(*) AS n_tweets
FROM current_posts GROUP BY 1

SELECT date_trunc('day', received_at) AS window_start, date_trunc('day', received_at) + INTERVAL 1 DAY AS window_end,
       count(*) AS n_tweets
FROM earliest_posts GROUP BY 1, 2

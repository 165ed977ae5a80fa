, hourly AS (
  SELECT hashtag, date_trunc('hour', timezone('UTC', received_at)) AS hour, count(*) AS n
  FROM current_tags GROUP BY 1, 2
), marked AS (
  SELECT *, CASE WHEN lag(hour) OVER (PARTITION BY hashtag ORDER BY hour) IS NULL
                   OR (epoch(hour) - epoch(lag(hour) OVER (PARTITION BY hashtag ORDER BY hour))) / 3600 - 1 > 3
                 THEN 1 ELSE 0 END AS new_burst
  FROM hourly
), numbered AS (
  SELECT *, sum(new_burst) OVER (PARTITION BY hashtag ORDER BY hour ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT hashtag, min(hour) AS burst_start, max(hour) + INTERVAL 1 HOUR AS burst_end, sum(n) AS n,
       count(*) AS active_hours, max(n) AS peak_hour_n
FROM numbered GROUP BY hashtag, burst HAVING sum(n) >= 3

WITH facts AS (
  SELECT id, arg_min({'v': created_at}, (received_at, created_at IS NULL, created_at)).v AS created_at,
         arg_min({'v': "user".id}, (received_at, "user".id IS NULL, "user".id)).v AS user_id
  FROM feed WHERE id IS NOT NULL AND "user".id IS NOT NULL GROUP BY id
), hourly AS (
  SELECT user_id, CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS hour, count(*) AS n
  FROM facts WHERE created_at IS NOT NULL GROUP BY 1, 2
), shares AS (
  SELECT *, sum(n) OVER (PARTITION BY user_id) AS total FROM hourly
)
SELECT user_id, CAST(any_value(total) AS BIGINT) AS n_statuses, count(*) AS active_hours,
       arg_min(hour, (-n, hour)) AS peak_hour, max(n / total) AS peak_share,
       -sum((n / total) * log2(n / total)) AS hour_entropy
FROM shares GROUP BY user_id HAVING any_value(total) >= 20

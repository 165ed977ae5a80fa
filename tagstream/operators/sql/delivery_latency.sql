WITH facts AS (
  SELECT id, min(received_at) AS first_received_at,
         arg_min({'v': created_at}, (received_at, created_at IS NULL, created_at)).v AS created_at
  FROM feed WHERE id IS NOT NULL GROUP BY id
), delays AS (
  SELECT id, CAST(timezone('UTC', created_at) AS DATE) AS created_date,
         (epoch_us(first_received_at) - epoch_us(created_at)) / 1e6 AS delay
  FROM facts
), ranked AS (
  SELECT created_date, delay, row_number() OVER (PARTITION BY created_date ORDER BY delay) AS pos,
         count(*) OVER (PARTITION BY created_date) AS n
  FROM delays WHERE delay IS NOT NULL
)
SELECT created_date, n,
       max(CASE WHEN pos = ceil(0.5 * n) THEN delay END) AS p50,
       max(CASE WHEN pos = ceil(0.9 * n) THEN delay END) AS p90,
       max(CASE WHEN pos = ceil(0.99 * n) THEN delay END) AS p99
FROM ranked GROUP BY created_date, n

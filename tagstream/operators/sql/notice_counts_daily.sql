SELECT received_date, kind, count(*) AS n FROM (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date,
         CASE WHEN delete_notice IS NOT NULL THEN 'delete' WHEN limit_notice IS NOT NULL THEN 'limit'
              WHEN scrub_geo IS NOT NULL THEN 'scrub_geo' WHEN stall_warning IS NOT NULL THEN 'warning' END AS kind
  FROM feed WHERE id IS NULL)
WHERE kind IS NOT NULL GROUP BY 1, 2

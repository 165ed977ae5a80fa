WITH facts AS (
  SELECT id, arg_min({'v': created_at}, (received_at, created_at IS NULL, created_at)).v AS created_at,
         arg_min({'v': lang}, (received_at, lang IS NULL, lang)).v AS lang
  FROM feed WHERE id IS NOT NULL GROUP BY id
)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS created_date, lang, count(*) AS n FROM facts GROUP BY 1, 2

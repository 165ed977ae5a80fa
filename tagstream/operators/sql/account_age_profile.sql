WITH facts AS (
  SELECT id, arg_min({'v': "user"}, (received_at, "user" IS NULL, "user")).v AS u
  FROM feed WHERE id IS NOT NULL AND "user" IS NOT NULL GROUP BY id
)
SELECT CAST(year(timezone('UTC', u.created_at)) AS INTEGER) AS account_year,
       count(*) AS n_statuses, count(DISTINCT u.id) AS n_users
FROM facts WHERE u.created_at IS NOT NULL GROUP BY 1

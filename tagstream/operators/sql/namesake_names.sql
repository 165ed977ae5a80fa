SELECT "user".name AS user_name, count(DISTINCT "user".id) AS n_accounts, count(DISTINCT id) AS n_statuses
FROM feed WHERE id IS NOT NULL AND "user".name IS NOT NULL AND "user".id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT "user".id) >= 2

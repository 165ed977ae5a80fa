SELECT text, count(DISTINCT id) AS n_statuses, count(DISTINCT "user".id) AS n_users
FROM feed WHERE id IS NOT NULL AND text <> ''
GROUP BY text HAVING count(DISTINCT id) >= 5

WITH statuses AS (
  SELECT id, arg_min({'v': created_at}, (received_at, created_at IS NULL, created_at)).v AS created_at,
         arg_min({'v': "user".id}, (received_at, "user".id IS NULL, "user".id)).v AS user_id
  FROM feed WHERE id IS NOT NULL GROUP BY id
), active AS (
  SELECT DISTINCT user_id, date_trunc('week', timezone('UTC', created_at))::DATE AS week
  FROM statuses WHERE created_at IS NOT NULL AND user_id IS NOT NULL
), cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id
), sizes AS (SELECT cohort_week, count(*) AS size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS n_authors, count(*) / any_value(size) AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL

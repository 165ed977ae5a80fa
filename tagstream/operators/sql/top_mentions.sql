WITH texts AS (
  SELECT id, arg_min({'v': text}, (received_at, text IS NULL, text)).v AS text
  FROM feed WHERE id IS NOT NULL GROUP BY id
)
SELECT handle, count(*) AS n
FROM (SELECT lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS handle FROM texts)
GROUP BY handle ORDER BY n DESC, handle LIMIT 10

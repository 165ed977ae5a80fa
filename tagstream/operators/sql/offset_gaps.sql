WITH present AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
stepped AS (
  SELECT topic, "partition", "offset",
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM present)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" AS gap_end, "offset" - prev - 1 AS n_missing
FROM stepped WHERE "offset" - prev > 1

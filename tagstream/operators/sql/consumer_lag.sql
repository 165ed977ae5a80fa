WITH records AS (
  SELECT DISTINCT topic, "partition", "offset" FROM messages WHERE topic IN ('social.posts', 'social.posts.retry')
), pending AS (
  SELECT topic, "partition", count(*) AS n FROM records m
  WHERE NOT EXISTS (SELECT 1 FROM batch_commits c WHERE c.topic = m.topic AND c."partition" = m."partition"
                    AND c.start_offset <= m."offset" AND m."offset" < c.end_offset)
  GROUP BY 1, 2
)
SELECT r.topic, r."partition", max(r."offset") AS max_offset,
       (SELECT max(end_offset) FROM batch_commits c WHERE c.topic = r.topic AND c."partition" = r."partition") AS committed_end,
       coalesce(any_value(p.n), 0) AS n_pending
FROM records r LEFT JOIN pending p ON p.topic = r.topic AND p."partition" = r."partition"
GROUP BY r.topic, r."partition"

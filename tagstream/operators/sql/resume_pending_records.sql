SELECT DISTINCT m.topic, m."partition", m."offset", m.key, m.value FROM messages m
WHERE m.topic IN ('social.posts', 'social.posts.retry')
  AND NOT EXISTS (SELECT 1 FROM batch_commits c WHERE c.topic = m.topic AND c."partition" = m."partition"
                  AND c.start_offset <= m."offset" AND m."offset" < c.end_offset)

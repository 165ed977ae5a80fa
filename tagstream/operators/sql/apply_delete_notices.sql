SELECT id, timezone('UTC', min(received_at)) AS first_received_at FROM feed
WHERE id IS NOT NULL
  AND id NOT IN (SELECT delete_notice.status_id FROM feed WHERE delete_notice.status_id IS NOT NULL)
GROUP BY id

SELECT id, timezone('UTC', received_at) AS received_at FROM feed
WHERE id IS NOT NULL
  AND CAST(('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.1 * 4294967296

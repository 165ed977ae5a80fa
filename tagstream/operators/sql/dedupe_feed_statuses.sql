SELECT id,
       timezone('UTC', arg_min({'v': created_at}, (received_at, created_at IS NULL, created_at)).v) AS created_at,
       timezone('UTC', min(received_at)) AS first_received_at,
       count(*) AS n_deliveries,
       arg_min({'v': lang}, (received_at, lang IS NULL, lang)).v AS lang,
       arg_min({'v': "user".id}, (received_at, "user".id IS NULL, "user".id)).v AS user_id
FROM feed WHERE id IS NOT NULL GROUP BY id

SELECT 'Data: ' || coalesce(value, '') AS line FROM messages WHERE topic = 'social.posts'

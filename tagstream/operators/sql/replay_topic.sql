SELECT DISTINCT "partition", "offset", key, value FROM messages WHERE topic = 'social.posts'

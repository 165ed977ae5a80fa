SELECT 'posts' AS table_name, count(*) AS n_rows FROM current_posts
UNION ALL SELECT 'tags', count(*) FROM current_tags

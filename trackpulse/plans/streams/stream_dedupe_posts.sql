SELECT id_tweet, text, created_at FROM posts
QUALIFY row_number() OVER (PARTITION BY id_tweet ORDER BY fetched_at) = 1

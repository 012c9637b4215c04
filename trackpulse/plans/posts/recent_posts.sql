-- uses: latest_posts
SELECT row_number() OVER (ORDER BY id_tweet DESC)::INT AS recency_rank, id_tweet, text, created_at
FROM latest_posts
WHERE tagged AND coalesce(id_tweet > (SELECT max(id_tweet) FROM plays), true)
QUALIFY recency_rank <= 100

-- uses: landed_posts, read_search_pages
WITH hits AS (
    SELECT * FROM read_search_pages
    WHERE hit_rank = 1
    QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY search_id DESC) = 1
)
SELECT id_tweet, text_tweet, posted_at AS created_at,
    'https://posts.example/author/status/' || id_tweet AS url_tweet,
    id_track, name, popularity, artists_id, artists_name
FROM landed_posts JOIN hits ON text_tweet = query_text

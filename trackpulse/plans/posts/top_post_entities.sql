-- uses: latest_posts
WITH held AS (
    SELECT id_tweet, 'hashtag' AS kind, unnest(entities.hashtags).tag AS raw FROM latest_posts
    UNION ALL SELECT id_tweet, 'cashtag', unnest(entities.cashtags).tag FROM latest_posts
    UNION ALL SELECT id_tweet, 'mention', unnest(entities.mentions).username FROM latest_posts
    UNION ALL
    SELECT id_tweet, 'host', regexp_extract(unnest(entities.urls).expanded_url, '://([^/?#:]*)', 1)
    FROM latest_posts
), counted AS (
    SELECT kind, lower(raw) AS entity_text, count(DISTINCT id_tweet) AS n_posts
    FROM held WHERE raw != '' GROUP BY ALL
)
SELECT kind,
    row_number() OVER (PARTITION BY kind ORDER BY n_posts DESC, entity_text)::INT AS entity_rank,
    entity_text, n_posts
FROM counted
QUALIFY entity_rank <= 20

-- uses: cleaned_deliveries
WITH windowed AS (
    SELECT id_tweet, tag, to_timestamp((floor(epoch(posted_at) / 1800) - unnest([0, 1, 2, 3])) * 1800) AS window_start
    FROM (SELECT id_tweet, posted_at, unnest(other_tags) AS tag FROM cleaned_deliveries)
    WHERE posted_at IS NOT NULL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY n_posts DESC, tag)::INT AS trend_rank, tag, n_posts
FROM (SELECT window_start, tag, count(DISTINCT id_tweet) AS n_posts FROM windowed GROUP BY ALL)
QUALIFY trend_rank <= 5

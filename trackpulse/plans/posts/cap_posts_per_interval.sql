-- uses: latest_posts
SELECT id_tweet, window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY id_tweet DESC)::INT AS recency_rank,
    count(*) OVER (PARTITION BY window_start) AS n_in_window
FROM (
    SELECT id_tweet, to_timestamp(floor(epoch(posted_at) / 1800) * 1800) AS window_start
    FROM latest_posts
    WHERE tagged AND posted_at IS NOT NULL
)
QUALIFY recency_rank <= 100

-- uses: landed_responses
WITH daily AS (
    SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS usage_date, count(*) AS n_requests,
        count(*) FILTER (status_code = 429) AS n_rate_limited,
        coalesce(sum(json_array_length(answer, '$.data')), 0)::BIGINT AS n_posts
    FROM landed_responses
    WHERE service = 'posts'
    GROUP BY usage_date
)
SELECT *,
    sum(n_posts) OVER (PARTITION BY date_trunc('month', usage_date) ORDER BY usage_date)::BIGINT AS month_to_date,
    500000 - month_to_date AS quota_left
FROM daily

-- uses: landed_responses
WITH sized AS (
    SELECT *, coalesce(json_array_length(answer, CASE service
        WHEN 'posts' THEN '$.data' WHEN 'search' THEN '$.tracks.items' ELSE '$.audio_features' END), 0) AS n
    FROM landed_responses
)
SELECT service, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    CASE WHEN status_code = 429 THEN 'rate_limited' WHEN status_code != 200 THEN 'failed'
        WHEN answer IS NULL THEN 'malformed' WHEN n = 0 THEN 'empty' ELSE 'ok' END AS outcome,
    count(*) AS n_responses, sum(n)::BIGINT AS n_elements
FROM sized
GROUP BY ALL

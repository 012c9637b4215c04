-- uses: landed_responses, page_deliveries
WITH covered AS (
    SELECT DISTINCT floor(epoch(fetched_at) / 1800)::BIGINT AS run
    FROM landed_responses
    WHERE service = 'posts' AND answer IS NOT NULL
), gaps AS (
    SELECT to_timestamp((earlier + 1) * 1800) AS gap_start, to_timestamp(run * 1800) AS gap_end,
        run - earlier - 1 AS n_runs
    FROM (SELECT run, lag(run) OVER (ORDER BY run) AS earlier FROM covered)
    WHERE n_runs > 0
), opened AS (
    SELECT *,
        (SELECT count(*) FROM post_pages WHERE fetched_at >= gap_start AND fetched_at < gap_end) AS n_bad_pages,
        (SELECT max(id_tweet) FROM page_deliveries WHERE fetched_at < gap_start) AS since_id
    FROM gaps
)
SELECT *, (
    SELECT min(id_tweet) FROM page_deliveries
    WHERE fetched_at >= gap_end AND (since_id IS NULL OR id_tweet > since_id)) AS until_id
FROM opened

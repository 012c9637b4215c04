-- uses: artist_plays
WITH days AS (
    SELECT DISTINCT (created_at AT TIME ZONE 'UTC')::DATE AS chart_date FROM plays
), gains AS (
    SELECT chart_date, artist_id, count(*) FILTER (played > chart_date - 7) AS n_recent,
        count(*) FILTER (played <= chart_date - 7) AS n_before, n_recent - n_before AS gain
    FROM days
    JOIN (SELECT artist_id, (created_at AT TIME ZONE 'UTC')::DATE AS played FROM artist_plays)
        ON played BETWEEN chart_date - 13 AND chart_date
    GROUP BY chart_date, artist_id
)
SELECT chart_date, row_number() OVER (PARTITION BY chart_date ORDER BY gain DESC, artist_id)::INT AS trend_rank,
    artist_id, n_recent, n_before, gain
FROM gains
WHERE gain > 0
QUALIFY trend_rank <= 10

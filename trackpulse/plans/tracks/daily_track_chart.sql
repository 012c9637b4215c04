WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY chart_date ORDER BY n_plays DESC, id_track) AS place
    FROM (
        SELECT (created_at AT TIME ZONE 'UTC')::DATE AS chart_date, id_track,
            first(name ORDER BY id_tweet DESC) AS name, count(*) AS n_plays
        FROM plays
        WHERE created_at IS NOT NULL AND id_track IS NOT NULL
        GROUP BY ALL
    )
), charted AS (
    SELECT *, row_number() OVER (PARTITION BY id_track ORDER BY chart_date) AS nth FROM ranked WHERE place <= 10
)
SELECT chart_date, place::INT AS chart_rank, id_track, name, n_plays,
    (SELECT place FROM ranked WHERE id_track = own.id_track AND chart_date = own.chart_date - 1) AS previous_rank,
    (SELECT count(*) FROM charted WHERE id_track = own.id_track AND nth <= own.nth
        AND own.chart_date - chart_date = own.nth - nth)::INT AS streak_days
FROM charted own

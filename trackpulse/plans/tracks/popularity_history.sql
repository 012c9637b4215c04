WITH compared AS (
    SELECT id_track, created_at, id_tweet, popularity,
        popularity IS DISTINCT FROM lag(popularity) OVER (PARTITION BY id_track ORDER BY created_at, id_tweet)
            AS changed
    FROM plays
    WHERE id_track IS NOT NULL AND created_at IS NOT NULL AND popularity IS NOT NULL
), versions AS (
    SELECT id_track, version_no::INT AS version_no, popularity, min(created_at) AS valid_from, count(*) AS n_plays
    FROM (
        SELECT *, sum(changed::INT) OVER (PARTITION BY id_track ORDER BY created_at, id_tweet) AS version_no
        FROM compared
    )
    GROUP BY ALL
)
SELECT id_track, version_no, popularity, valid_from, lead(valid_from) OVER in_order AS valid_to, n_plays,
    popularity::BIGINT - lag(popularity) OVER in_order AS delta
FROM versions
WINDOW in_order AS (PARTITION BY id_track ORDER BY version_no)

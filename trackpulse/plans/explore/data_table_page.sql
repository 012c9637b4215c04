-- uses: searchable_plays
WITH found AS (
    SELECT *, count(*) OVER () AS n_filtered,
        row_number() OVER (ORDER BY popularity DESC NULLS LAST, energy NULLS LAST, id_tweet DESC) AS row_no
    FROM searchable_plays
    WHERE contains(shown, 'the') AND contains(shown, '2022')
)
SELECT row_no, id_tweet, created_at, url_tweet, name, artists_name, popularity, danceability, energy,
    duration_ms, min(row_no) OVER () AS first_row, max(row_no) OVER () AS last_row, n_filtered,
    (SELECT count(*) FROM plays) AS n_total
FROM found
WHERE row_no BETWEEN 26 AND 50

-- uses: data_table_view
WITH classed AS (
    SELECT id_track, v.popularity,
        CASE WHEN v.speechiness IS NULL THEN 'unknown' WHEN v.speechiness < 33 THEN 'low'
            WHEN v.speechiness > 66 THEN 'high' ELSE 'mixed' END AS s,
        CASE v.instrumentalness > 50 WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END AS i,
        CASE v.liveness > 80 WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END AS l,
        CASE v.mode WHEN 1 THEN 'major' WHEN 0 THEN 'minor' ELSE 'unknown' END AS m
    FROM plays JOIN data_table_view v USING (id_tweet)
)
SELECT coalesce(s, 'all') AS speech, coalesce(i, 'all') AS instrumental, coalesce(l, 'all') AS live,
    coalesce(m, 'all') AS modality, count(*) AS n_plays, count(DISTINCT id_track) AS n_tracks,
    avg(popularity) AS avg_popularity
FROM classed
GROUP BY CUBE (s, i, l, m)
HAVING count(*) > 0

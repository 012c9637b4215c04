-- uses: data_table_view
WITH shown AS (
    SELECT id_tweet, id_track, v.popularity::DOUBLE AS popularity, v.danceability, v.energy, v.speechiness,
        v.acousticness, v.instrumentalness, v.liveness, v.valence
    FROM plays JOIN data_table_view v USING (id_tweet)
    WHERE id_track IS NOT NULL
), newest AS (
    SELECT id_track, metric, arg_max(amount, id_tweet) AS amount
    FROM shown UNPIVOT (amount FOR metric IN (COLUMNS(* EXCLUDE (id_tweet, id_track))))
    GROUP BY ALL
), ranges AS (
    SELECT metric, unnest([0, 20, 40, 60, 80]) AS range_start
    FROM (SELECT unnest(['popularity', 'danceability', 'energy', 'speechiness', 'acousticness',
        'instrumentalness', 'liveness', 'valence']) AS metric)
)
SELECT r.metric, range_start, count(id_track) AS n_tracks,
    100 * count(id_track) / nullif(sum(count(id_track)) OVER (PARTITION BY r.metric), 0) AS percent_of_tracks
FROM ranges r
LEFT JOIN newest n ON r.metric = n.metric AND amount >= range_start
    AND (amount < range_start + 20 OR amount = 100 AND range_start = 80)
GROUP BY r.metric, range_start

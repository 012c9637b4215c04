-- uses: artist_credits, latest_features
WITH measured AS (
    SELECT id_track, unnest(['popularity', 'danceability', 'energy', 'valence']) AS metric,
        unnest([popularity, danceability * 100, energy * 100, valence * 100]) AS amount
    FROM tracks LEFT JOIN latest_features USING (id_track)
), means AS (
    SELECT artist_id, metric, count(*) AS n_tracks, avg(amount) AS mean_value
    FROM measured JOIN artist_credits USING (id_track)
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (SELECT avg(amount) FROM measured WHERE metric = own.metric) AS catalog_mean,
    (SELECT count(*) FROM means WHERE metric = own.metric AND own.mean_value - mean_value > 1e-6)
        AS n_artists_below,
    count(*) OVER (PARTITION BY metric) AS n_artists
FROM means own

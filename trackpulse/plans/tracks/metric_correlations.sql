WITH names AS (
    SELECT
        unnest(['popularity', 'danceability', 'energy', 'loudness', 'speechiness', 'acousticness',
            'instrumentalness', 'liveness', 'valence', 'tempo', 'duration_ms']) AS metric
), measured AS (
    SELECT * FROM (
        SELECT id_tweet, COLUMNS(['popularity', 'danceability', 'energy', 'loudness', 'speechiness',
            'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo', 'duration_ms'])::DOUBLE
        FROM plays
    ) UNPIVOT (amount FOR metric IN (COLUMNS(* EXCLUDE (id_tweet))))
), paired AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.amount AS x, b.amount AS y
    FROM measured a JOIN measured b ON a.id_tweet = b.id_tweet AND a.metric < b.metric
)
SELECT metric_a, metric_b, count(x) AS n_plays,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT a.metric AS metric_a, b.metric AS metric_b FROM names a JOIN names b ON a.metric < b.metric)
LEFT JOIN paired USING (metric_a, metric_b)
GROUP BY ALL

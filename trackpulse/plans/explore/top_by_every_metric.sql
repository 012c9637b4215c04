-- uses: data_table_view
WITH keyed AS (
    SELECT id_tweet, name,
        unnest(['popularity', 'danceability', 'energy', 'loudness', 'speechiness', 'acousticness',
            'instrumentalness', 'liveness', 'valence', 'tempo', 'duration_ms', 'id_tweet']) AS sort_key,
        unnest([popularity, danceability, energy, loudness, speechiness, acousticness,
            instrumentalness, liveness, valence, tempo, duration_ms, NULL]) AS metric_value
    FROM data_table_view
)
SELECT sort_key, if(sign = 1, 'asc', 'desc') AS direction,
    row_number() OVER (
        PARTITION BY sort_key, sign ORDER BY sign * metric_value NULLS LAST, sign * id_tweet::HUGEINT
    )::INT AS chart_rank,
    id_tweet, name, metric_value
FROM (SELECT *, unnest([1, -1]) AS sign FROM keyed)
QUALIFY chart_rank <= 20

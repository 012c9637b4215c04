-- uses: data_table_view
WITH top AS (
    SELECT *, row_number() OVER (ORDER BY danceability DESC NULLS LAST, id_tweet DESC)::INT AS chart_rank
    FROM data_table_view
    QUALIFY chart_rank <= 20
)
SELECT chart_rank, unnest(['popularity', 'energy', 'valence', 'duration_ms']) AS metric, id_tweet,
    left(name, 10) || '...' AS label, unnest(['bar', 'line', 'bar', 'bar']) AS kind,
    unnest([popularity, energy, valence, duration_ms]) AS metric_value
FROM top

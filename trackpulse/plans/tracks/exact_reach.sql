-- The true counts that approx_distinct_reach estimates.
WITH dated AS (
    SELECT *, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM plays WHERE created_at IS NOT NULL
), periods AS (
    SELECT *, unnest(['day', 'week', 'all']) AS grain,
        unnest([day, date_trunc('week', day)::DATE, (SELECT min(day) FROM dated)]) AS period_start
    FROM dated
)
SELECT grain, period_start, count(*) AS n_plays, count(DISTINCT id_track) AS n_tracks,
    coalesce(list_unique(flatten(list(
        regexp_extract_all(translate(artists_id, '{}', ''), '[^,]+')))), 0) AS n_artists
FROM periods
GROUP BY ALL

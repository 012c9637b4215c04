SELECT unnest(['loaded', 'created_again']) AS stage, count(*) AS n_rows, 22 AS n_columns,
    count(DISTINCT id_track) AS n_tracks, max(id_tweet) AS since_id
FROM plays
UNION ALL SELECT unnest(['created', 'reset']), 0, 22, 0, NULL

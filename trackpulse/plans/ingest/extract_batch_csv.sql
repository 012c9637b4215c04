-- uses: join_search_hits, read_feature_pages
SELECT m.* REPLACE (
        nullif(text_tweet, '') AS text_tweet, nullif(m.id_track, '') AS id_track, nullif(name, '') AS name),
    danceability::FLOAT AS danceability, energy::FLOAT AS energy, key, loudness::FLOAT AS loudness,
    speechiness::FLOAT AS speechiness, acousticness::FLOAT AS acousticness,
    instrumentalness::FLOAT AS instrumentalness, liveness::FLOAT AS liveness,
    valence::FLOAT AS valence, tempo::FLOAT AS tempo, duration_ms, time_signature, mode::FLOAT AS mode
FROM join_search_hits m LEFT JOIN read_feature_pages f ON m.id_track = f.id_track

-- All that a play says about each catalog track.
-- uses: encoded_tracks, latest_features
SELECT id_track, name, popularity, artists_id, artists_name,
    danceability::FLOAT AS danceability, energy::FLOAT AS energy, key, loudness::FLOAT AS loudness,
    speechiness::FLOAT AS speechiness, acousticness::FLOAT AS acousticness,
    instrumentalness::FLOAT AS instrumentalness, liveness::FLOAT AS liveness,
    valence::FLOAT AS valence, tempo::FLOAT AS tempo, duration_ms, time_signature, mode::FLOAT AS mode
FROM encoded_tracks LEFT JOIN latest_features USING (id_track)

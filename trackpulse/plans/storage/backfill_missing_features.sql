-- uses: latest_features
WITH repaired AS (
    SELECT id_tweet, text_tweet, created_at, url_tweet, id_track, name, popularity, artists_id,
        artists_name, f.danceability::FLOAT, f.energy::FLOAT, f.key, f.loudness::FLOAT,
        f.speechiness::FLOAT, f.acousticness::FLOAT, f.instrumentalness::FLOAT, f.liveness::FLOAT,
        f.valence::FLOAT, f.tempo::FLOAT, f.duration_ms, f.time_signature, f.mode::FLOAT
    FROM plays p JOIN latest_features f USING (id_track)
    WHERE coalesce(p.danceability, p.energy, p.key, p.loudness, p.speechiness, p.acousticness,
        p.instrumentalness, p.liveness, p.valence, p.tempo, p.duration_ms, p.time_signature,
        p.mode) IS NULL
)
SELECT *, false AS repaired FROM plays ANTI JOIN repaired USING (id_tweet)
UNION ALL SELECT *, true FROM repaired

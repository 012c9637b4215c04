SELECT id_tweet, strftime(created_at AT TIME ZONE 'UTC', '%m/%d/%Y %H:%M:%S') AS created_at,
    url_tweet, name, translate(artists_name, '{}', '') AS artists_name, popularity,
    round_even(danceability::DOUBLE * 100, 3) AS danceability,
    round_even(energy::DOUBLE * 100, 3) AS energy,
    key,
    round_even(loudness::DOUBLE, 3) AS loudness,
    round_even(speechiness::DOUBLE * 100, 3) AS speechiness,
    round_even(acousticness::DOUBLE * 100, 3) AS acousticness,
    round_even(instrumentalness::DOUBLE * 100, 3) AS instrumentalness,
    round_even(liveness::DOUBLE * 100, 3) AS liveness,
    round_even(valence::DOUBLE * 100, 3) AS valence,
    round_even(tempo::DOUBLE, 3) AS tempo,
    round_even(duration_ms / 1000, 0) AS duration_ms,
    time_signature,
    round_even(mode::DOUBLE, 0) AS mode
FROM plays

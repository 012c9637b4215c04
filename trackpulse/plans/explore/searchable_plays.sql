-- The data view with all shown values as one lower-case text, a value to a line.
-- uses: data_table_view
SELECT *, translate(
    concat_ws(chr(10), id_tweet, created_at, url_tweet, name, artists_name, popularity, key, time_signature,
        array_to_string([regexp_replace(printf('%.3f', number), '\.?0*$', '') FOR number IN [
            danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness,
            valence, tempo, duration_ms, mode]], chr(10))),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shown
FROM data_table_view

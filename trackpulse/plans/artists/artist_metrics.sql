-- uses: artist_plays, split_play_artists
WITH named AS (
    SELECT artist_id, first(artist_name ORDER BY id_tweet DESC, artist_no) AS artist_name
    FROM split_play_artists
    WHERE artist_name IS NOT NULL
    GROUP BY artist_id
)
SELECT artist_id, artist_name, count(*) AS n_plays, count(DISTINCT id_track) AS n_tracks,
    min(created_at) AS first_play, max(created_at) AS last_play,
    avg(popularity) AS avg_popularity, avg(danceability) AS avg_danceability, avg(energy) AS avg_energy,
    avg(loudness) AS avg_loudness, avg(speechiness) AS avg_speechiness,
    avg(acousticness) AS avg_acousticness, avg(instrumentalness) AS avg_instrumentalness,
    avg(liveness) AS avg_liveness, avg(valence) AS avg_valence, avg(tempo) AS avg_tempo,
    avg(duration_ms) AS avg_duration_ms
FROM artist_plays LEFT JOIN named USING (artist_id)
GROUP BY ALL

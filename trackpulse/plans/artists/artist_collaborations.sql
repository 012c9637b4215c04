-- uses: artist_credits
WITH played AS (
    SELECT id_track, count(id_tweet) AS n FROM tracks LEFT JOIN plays USING (id_track) GROUP BY id_track
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS n_tracks, sum(n)::BIGINT AS n_plays,
    first(id_track ORDER BY n DESC, id_track) AS top_track
FROM artist_credits a JOIN artist_credits b USING (id_track) JOIN played USING (id_track)
WHERE a.artist_id < b.artist_id
GROUP BY ALL

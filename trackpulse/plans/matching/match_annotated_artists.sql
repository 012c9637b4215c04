-- uses: latest_posts
WITH credits AS (
    SELECT id_track, a.id AS artist_id,
        translate(trim(a.name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT id_track, unnest(artists) AS a FROM tracks)
), people AS (
    SELECT id_tweet, a.probability,
        translate(trim(a.normalized_text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT id_tweet, unnest(entities.annotations) AS a FROM latest_posts)
    WHERE a.type = 'Person' AND a.probability >= 0.5
)
SELECT id_tweet, artist_id, max(probability) AS probability, n_tracks
FROM people
JOIN (SELECT DISTINCT artist_id, folded FROM credits WHERE folded != '') USING (folded)
JOIN (SELECT artist_id, count(DISTINCT id_track) AS n_tracks FROM credits GROUP BY ALL) USING (artist_id)
GROUP BY ALL

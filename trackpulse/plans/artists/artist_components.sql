-- uses: artist_credits
WITH RECURSIVE links AS (
    SELECT DISTINCT a.artist_id, b.artist_id AS partner
    FROM artist_credits a JOIN artist_credits b USING (id_track)
), reached(origin, artist_id) AS (
    SELECT artist_id, artist_id FROM links GROUP BY artist_id HAVING artist_id = min(partner)
    UNION SELECT origin, partner FROM reached JOIN links USING (artist_id)
)
SELECT artist_id, component_id, count(*) OVER (PARTITION BY component_id) AS n_artists, n_partners
FROM (SELECT artist_id, min(origin) AS component_id FROM reached GROUP BY artist_id)
JOIN (SELECT artist_id, count(*) - 1 AS n_partners FROM links GROUP BY artist_id) USING (artist_id)

-- One row per catalog track and distinct artist id.
SELECT DISTINCT * FROM (SELECT id_track, unnest(artists).id AS artist_id FROM tracks)
WHERE artist_id IS NOT NULL

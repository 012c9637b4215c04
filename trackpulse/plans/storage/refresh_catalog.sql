-- uses: encoded_tracks, read_search_pages
WITH sighted AS (
    SELECT * FROM read_search_pages
    QUALIFY row_number() OVER (PARTITION BY id_track ORDER BY search_id DESC, hit_rank) = 1
)
SELECT s.id_track, s.name, s.popularity, s.artists_id, s.artists_name, t.isrc,
    s.fetched_at AS seen_at, t.popularity AS old_popularity,
    if(t.id_track IS NULL, 'inserted', 'refreshed') AS outcome
FROM sighted s LEFT JOIN encoded_tracks t ON s.id_track = t.id_track
UNION ALL SELECT *, NULL, popularity, 'kept' FROM encoded_tracks ANTI JOIN sighted USING (id_track)

-- The catalog with its artists as stored text.
SELECT id_track, name, popularity,
    '{' || coalesce(array_to_string([coalesce(a.id, '') FOR a IN artists], ','), '') || '}' AS artists_id,
    '{' || coalesce(array_to_string([replace(coalesce(a.name, ''), ',', ' ') FOR a IN artists], ','), '')
        || '}' AS artists_name,
    isrc
FROM tracks

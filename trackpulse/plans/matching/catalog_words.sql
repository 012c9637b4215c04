-- The words of each track's title, and of its title and artists together.
SELECT id_track, name, popularity,
    list_distinct(regexp_extract_all(
        lower(regexp_replace(coalesce(name, ''), '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+')) AS title,
    list_distinct(regexp_extract_all(
        lower(regexp_replace(coalesce(described, ''), '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+')) AS document
FROM (SELECT *, concat_ws(' ', name, array_to_string([a.name FOR a IN artists], ' ')) AS described FROM tracks)

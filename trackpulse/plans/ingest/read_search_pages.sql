-- uses: landed_searches
WITH hits AS (
    SELECT *, from_json(item -> 'artists', '[{"id": "VARCHAR", "name": "VARCHAR"}]') AS artists
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM landed_searches)
)
SELECT search_id, place::INT AS hit_rank, fetched_at, query_text, item ->> 'id' AS id_track,
    item ->> 'name' AS name, (item ->> 'popularity')::INT AS popularity,
    '{' || coalesce(array_to_string([coalesce(a.id, '') FOR a IN artists], ','), '') || '}' AS artists_id,
    '{' || coalesce(array_to_string([replace(coalesce(a.name, ''), ',', ' ') FOR a IN artists], ','), '')
        || '}' AS artists_name
FROM hits
WHERE id_track IS NOT NULL

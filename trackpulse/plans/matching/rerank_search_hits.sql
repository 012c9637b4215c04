-- uses: read_search_pages
WITH worded AS (
    SELECT *, list_distinct(regexp_extract_all(
        lower(regexp_replace(coalesce(query_text, ''), '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+')) AS asked,
        list_distinct(regexp_extract_all(
        lower(regexp_replace(coalesce(concat_ws(' ', name, artists_name), ''), '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+')) AS offered
    FROM read_search_pages
)
SELECT search_id, id_track, hit_rank,
    len(list_intersect(asked, offered)) / greatest(len(list_distinct(asked || offered)), 1) AS similarity,
    count(*) OVER (PARTITION BY search_id)::INT AS n_hits, hit_rank != 1 AS changed
FROM worded
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY similarity DESC, hit_rank) = 1

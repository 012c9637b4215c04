WITH worded AS (
    SELECT id_tweet, id_track,
    list_distinct(regexp_extract_all(
        lower(regexp_replace(coalesce(text_tweet, ''), '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+')) AS said,
    list_distinct(regexp_extract_all(
        lower(regexp_replace(coalesce(name, ''), '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+')) AS title,
    list_distinct(regexp_extract_all(
        lower(regexp_replace(coalesce(artists_name, ''), '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+')) AS credits
    FROM plays
)
SELECT id_tweet, id_track, len(title)::INT AS n_title_tokens,
    len(list_intersect(title, said))::INT AS n_title_found, list_has_any(credits, said) AS artist_found
FROM worded
WHERE n_title_found < n_title_tokens / 2

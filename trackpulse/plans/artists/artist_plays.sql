-- One row per play and distinct artist id.
SELECT *, unnest(list_distinct(regexp_extract_all(translate(artists_id, '{}', ''), '[^,]+'))) AS artist_id
FROM plays

WITH lists AS (
    SELECT id_tweet, id_track,
        split(nullif(translate(artists_id, '{}', ''), ''), ',') AS ids,
        split(nullif(translate(artists_name, '{}', ''), ''), ',') AS names
    FROM plays
)
SELECT id_tweet, place::INT AS artist_no, id_track,
    nullif(ids[place], '') AS artist_id, nullif(names[place], '') AS artist_name
FROM (SELECT *, unnest(generate_series(1, greatest(len(ids), len(names), 0))) AS place FROM lists)

SELECT * REPLACE (
    nullif(text_tweet, '') AS text_tweet, nullif(url_tweet, '') AS url_tweet,
    nullif(id_track, '') AS id_track, nullif(name, '') AS name,
    nullif(artists_id, '') AS artists_id, nullif(artists_name, '') AS artists_name)
FROM plays

-- uses: suspect_matches, catalog_words
WITH suspects AS (
    SELECT id_tweet, id_track AS stored_track, list_distinct(regexp_extract_all(
        lower(regexp_replace(text_tweet, '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+')) AS words
    FROM plays SEMI JOIN suspect_matches USING (id_tweet)
)
SELECT id_tweet, stored_track, id_track AS proposed_track, name AS proposed_name,
    len(list_intersect(words, document))::INT AS score
FROM (SELECT *, unnest(words) AS word FROM suspects)
JOIN catalog_words ON word = title[1] AND list_has_all(words, title)
QUALIFY id_track IS DISTINCT FROM stored_track AND row_number() OVER (
    PARTITION BY id_tweet ORDER BY score DESC, popularity DESC NULLS LAST, id_track) = 1

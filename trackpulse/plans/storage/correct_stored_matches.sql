-- uses: rematch_suspect_plays, track_details
WITH worded AS (
    SELECT id_tweet, proposed_track, score,
        [list_distinct(regexp_extract_all(
            lower(regexp_replace(coalesce(s, ''), '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+'))
            FOR s IN list_concat(
                [text_tweet, concat(p.name, ' ', artists_name)], [a.name FOR a IN t.artists])] AS words
    FROM rematch_suspect_plays JOIN plays p USING (id_tweet) JOIN tracks t ON t.id_track = proposed_track
), clear AS (
    SELECT id_tweet, proposed_track
    FROM worded
    WHERE score > len(list_intersect(words[1], words[2]))
        AND true IN [len(w) > 0 AND list_has_all(words[1], w) FOR w IN words[3:]]
)
SELECT *, false AS corrected, NULL::VARCHAR AS old_id_track FROM plays ANTI JOIN clear USING (id_tweet)
UNION ALL
SELECT id_tweet, text_tweet, created_at, url_tweet, t.*, true, p.id_track
FROM plays p JOIN clear USING (id_tweet) JOIN track_details t ON t.id_track = proposed_track

WITH RECURSIVE keyed AS (
    SELECT id_track, nullif(isrc, '') AS isrc, nullif(artists[1].id, '') AS lead_id,
        nullif(translate(trim(regexp_split_to_array(name, ' \(| - ')[1], ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS base_title
    FROM tracks
), links AS (
    SELECT a.id_track, b.id_track AS other FROM keyed a JOIN keyed b USING (isrc)
    UNION SELECT a.id_track, b.id_track FROM keyed a JOIN keyed b USING (base_title, lead_id)
), reached(origin, id_track) AS (
    SELECT id_track, id_track FROM tracks
    UNION SELECT origin, other FROM reached JOIN links USING (id_track)
), played AS (
    SELECT id_track, t.popularity, count(id_tweet) AS n
    FROM tracks t LEFT JOIN plays USING (id_track)
    GROUP BY ALL
)
SELECT origin AS id_track, first(p.id_track ORDER BY popularity DESC NULLS LAST, p.id_track) AS main_track,
    count(*) AS n_versions, max(n) FILTER (p.id_track = origin) AS n_plays, sum(n)::BIGINT AS n_group_plays
FROM reached JOIN played p USING (id_track)
GROUP BY origin

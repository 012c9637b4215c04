-- uses: latest_features
SELECT * FROM (
    SELECT id_track, count(*) AS n_plays, max(created_at) AS last_play,
        id_track IN (SELECT id_track FROM tracks) AS in_catalog,
        id_track IN (
            SELECT id_track FROM latest_features
            WHERE concat(*COLUMNS(* EXCLUDE (id_track, fetched_at))) != ''
        ) AS has_measures
    FROM plays
    WHERE id_track != ''
    GROUP BY id_track
)
WHERE NOT in_catalog OR NOT has_measures

-- uses: match_catalog
WITH labelled AS (
    SELECT id_tweet, id_track AS label
    FROM match_reviews SEMI JOIN posts USING (id_tweet)
    QUALIFY row_number() OVER (PARTITION BY id_tweet ORDER BY review_id DESC) = 1
)
SELECT count(*) AS n_reviewed,
    count(*) FILTER (id_track = label) AS n_correct,
    count(*) FILTER (id_track != label) AS n_wrong,
    count(id_track) FILTER (label IS NULL) AS n_spurious,
    count(label) FILTER (id_track IS NULL) AS n_missed,
    count(*) FILTER (id_track IS NULL AND label IS NULL) AS n_rightly_none,
    (n_wrong + n_spurious) / nullif(count(id_track), 0) AS error_rate
FROM labelled LEFT JOIN match_catalog USING (id_tweet)

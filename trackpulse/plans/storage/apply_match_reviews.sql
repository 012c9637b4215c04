-- uses: build_plays_from_catalog, latest_posts, track_details
WITH labelled AS (
    SELECT id_tweet, text_tweet, posted_at, id_track AS label
    FROM match_reviews JOIN latest_posts USING (id_tweet)
    WHERE tagged
    QUALIFY review_id = max(review_id) OVER (PARTITION BY id_tweet)
), relabelled AS (
    SELECT id_tweet, text_tweet, posted_at AS created_at,
        'https://posts.example/author/status/' || id_tweet AS url_tweet, t.*
    FROM labelled JOIN track_details t ON t.id_track = label
), afterwards AS (
    SELECT * FROM build_plays_from_catalog
    ANTI JOIN relabelled USING (id_tweet)
    ANTI JOIN (FROM labelled WHERE label IS NULL) USING (id_tweet)
    UNION ALL SELECT * FROM relabelled
)
SELECT id_tweet, a.* EXCLUDE (id_tweet),
    CASE WHEN b.id_track IS NULL THEN 'inserted' WHEN a.id_track IS NULL THEN 'deleted'
        WHEN a.id_track != b.id_track THEN 'corrected' ELSE 'kept' END AS outcome,
    b.id_track AS old_id_track
FROM afterwards a FULL JOIN build_plays_from_catalog b USING (id_tweet)

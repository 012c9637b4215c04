-- Each reviewed post's latest label; empty if it names no track.
SELECT id_tweet, coalesce(first(id_track ORDER BY review_id DESC), '') AS true_track
FROM match_reviews
GROUP BY id_tweet

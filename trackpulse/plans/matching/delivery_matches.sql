-- The best candidate of each delivery.
-- uses: delivery_candidates
SELECT * FROM delivery_candidates
QUALIFY row_number() OVER (
    PARTITION BY id_tweet, fetched_at ORDER BY score DESC, popularity DESC NULLS LAST, id_track) = 1

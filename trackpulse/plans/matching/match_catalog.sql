-- uses: delivery_matches
SELECT id_tweet, id_track, name, score FROM delivery_matches WHERE is_latest

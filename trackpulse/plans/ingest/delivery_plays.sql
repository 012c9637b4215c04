-- The play that each tagged and matched delivery gives, with the time of its arrival.
-- uses: cleaned_deliveries, delivery_matches, track_details
SELECT id_tweet, text_tweet, posted_at AS created_at,
    'https://posts.example/author/status/' || id_tweet AS url_tweet, t.*, d.fetched_at
FROM (SELECT DISTINCT id_tweet, fetched_at, text_tweet, posted_at FROM cleaned_deliveries WHERE tagged) d
JOIN delivery_matches USING (id_tweet, fetched_at)
JOIN track_details t USING (id_track)

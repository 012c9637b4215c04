-- Every track whose whole title a delivery holds, found by counting all shared title words.
-- uses: delivery_words, catalog_words
WITH shared AS (
    SELECT id_tweet, fetched_at, id_track
    FROM (SELECT id_tweet, fetched_at, unnest(words) AS word FROM delivery_words)
    JOIN (SELECT id_track, len(title) AS n_title, unnest(title) AS word FROM catalog_words) USING (word)
    GROUP BY id_tweet, fetched_at, id_track, n_title
    HAVING count(*) = n_title
)
SELECT *, len(list_intersect(words, document))::INT AS score
FROM shared JOIN delivery_words USING (id_tweet, fetched_at) JOIN catalog_words USING (id_track)

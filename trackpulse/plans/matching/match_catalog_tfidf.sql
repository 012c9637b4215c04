-- uses: delivery_candidates, catalog_words
WITH frequencies AS (
    SELECT word, count(*) AS df FROM (SELECT unnest(document) AS word FROM catalog_words) GROUP BY word
), terms AS (
    SELECT *, pow(1 + ln((1 + (SELECT count(*) FROM tracks)) / (1 + coalesce(df, 0))), 2) AS square
    FROM (SELECT *, unnest(list_distinct(words || document)) AS word FROM delivery_candidates WHERE is_latest)
    LEFT JOIN frequencies USING (word)
), scored AS (
    SELECT id_tweet, id_track, popularity,
        sum(square) FILTER (word IN words AND word IN document)
            / sqrt(sum(square) FILTER (word IN words) * sum(square) FILTER (word IN document)) AS similarity
    FROM terms
    GROUP BY ALL
)
SELECT id_tweet,
    row_number() OVER (PARTITION BY id_tweet
        ORDER BY round(similarity, 9) DESC, popularity DESC NULLS LAST, id_track)::INT AS match_rank,
    id_track, similarity
FROM scored
QUALIFY match_rank <= 3

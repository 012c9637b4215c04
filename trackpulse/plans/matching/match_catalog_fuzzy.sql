-- uses: delivery_words, catalog_words, match_catalog
WITH typed AS (
    SELECT id_tweet, words, unnest(words) AS post_token
    FROM delivery_words ANTI JOIN match_catalog USING (id_tweet)
    WHERE is_latest
), titled AS (
    SELECT *, unnest(title) AS title_token FROM catalog_words
), typos AS MATERIALIZED (
    SELECT *
    FROM (SELECT DISTINCT post_token FROM typed)
    JOIN (SELECT DISTINCT title_token FROM titled WHERE len(title_token) >= 5)
        ON levenshtein(post_token, title_token) = 1
)
SELECT id_tweet, id_track, len(list_intersect(words, document))::INT AS score, title_token, post_token
FROM typed JOIN typos USING (post_token) JOIN titled USING (title_token)
WHERE [word FOR word IN title IF NOT list_contains(words, word)] = [title_token]
QUALIFY row_number() OVER (
    PARTITION BY id_tweet ORDER BY score DESC, popularity DESC NULLS LAST, id_track, post_token) = 1

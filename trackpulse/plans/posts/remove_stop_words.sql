-- uses: clean_posts
WITH pieces AS (
    SELECT id_tweet, unnest(split(text_tweet, ' ')) AS piece,
        generate_subscripts(split(text_tweet, ' '), 1) AS place
    FROM clean_posts
), checked AS (
    SELECT *, lower(piece) IN (SELECT word FROM stop_words) AS listed FROM pieces
)
SELECT id_tweet,
    coalesce(string_agg(piece, ' ' ORDER BY place) FILTER (piece != '' AND NOT listed), '') AS kept_text,
    count(*) FILTER (piece != '')::INT AS n_words,
    count(*) FILTER (piece != '' AND listed)::INT AS n_removed
FROM checked
GROUP BY id_tweet

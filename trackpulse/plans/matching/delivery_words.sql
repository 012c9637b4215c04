-- The words of each distinct delivery, and whether it is its post's latest.
-- uses: cleaned_deliveries
SELECT id_tweet, fetched_at, fetched_at = max(fetched_at) OVER (PARTITION BY id_tweet) AS is_latest,
    list_distinct(regexp_extract_all(lower(text_tweet), '[a-z0-9]+')) AS words
FROM (SELECT DISTINCT id_tweet, fetched_at, text_tweet FROM cleaned_deliveries)

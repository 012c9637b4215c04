-- Every readable post on the landed pages, with its entity spans.
-- uses: landed_responses
WITH elements AS (
    SELECT response_id, fetched_at, unnest(listed) AS post, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, answer -> '$.data[*]' AS listed FROM landed_responses WHERE service = 'posts')
)
SELECT response_id AS page_id, place::INT AS item_no, fetched_at,
    try_cast(post ->> 'id' AS BIGINT) AS id_tweet, post ->> 'text' AS text,
    post ->> 'created_at' AS created_at,
    from_json(post -> 'entities', '{
        "cashtags": [{"start": "INT", "end": "INT"}], "hashtags": [{"start": "INT", "end": "INT"}],
        "mentions": [{"start": "INT", "end": "INT"}], "urls": [{"start": "INT", "end": "INT"}]
    }') AS entities
FROM elements
WHERE regexp_full_match(post ->> 'id', '[0-9]+') AND id_tweet IS NOT NULL AND text IS NOT NULL

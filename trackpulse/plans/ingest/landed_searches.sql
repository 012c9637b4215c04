-- Every usable search, with the decoded text that was searched and its items.
-- uses: landed_responses
WITH encoded AS (
    SELECT *, list_filter(
        split(regexp_extract(answer ->> '$.tracks.href', '^[^?#]*\?([^#]*)', 1), '&'),
        lambda p: starts_with(p, 'query='))[1][7:] AS raw
    FROM landed_responses
    WHERE service = 'search' AND answer IS NOT NULL
)
SELECT response_id AS search_id, fetched_at, answer -> '$.tracks.items[*]' AS items,
    CASE WHEN regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*')
        THEN try(url_decode(replace(raw, '+', ' '))) END AS query_text
FROM encoded

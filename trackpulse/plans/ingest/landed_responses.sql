-- Every response of the three services; `answer` is its body if the response is usable.
SELECT *, CASE WHEN coalesce(status_code, 200) = 200 AND json_valid(body)
    THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS answer
FROM (
    SELECT 'posts' AS service, page_id AS response_id, fetched_at, status_code, body FROM post_pages
    UNION ALL SELECT 'search', search_id, fetched_at, status_code, body FROM search_pages
    UNION ALL SELECT 'features', lookup_id, fetched_at, status_code, body FROM feature_pages
)

-- uses: cleaned_page_deliveries, read_search_pages
SELECT page_id, item_no, id_tweet, text_tweet, search_id, id_track, popularity,
    epoch_ms(h.fetched_at) - epoch_ms(d.fetched_at) AS wait_ms
FROM cleaned_page_deliveries d
LEFT JOIN read_search_pages h ON hit_rank = 1 AND query_text = text_tweet
    AND epoch_ms(h.fetched_at) BETWEEN epoch_ms(d.fetched_at) AND epoch_ms(d.fetched_at) + 1800000
QUALIFY row_number() OVER (PARTITION BY page_id, item_no ORDER BY search_id) = 1

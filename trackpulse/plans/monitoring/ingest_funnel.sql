-- uses: page_deliveries, landed_posts, join_search_hits, read_feature_pages
WITH delivered AS (
    SELECT page_id, count(*) AS n FROM page_deliveries GROUP BY page_id
), survived AS (
    SELECT page_id, count(*) AS n_posts, count(*) FILTER (trim(p.text_tweet) != '') AS n_with_text,
        count(m.id_tweet) AS n_matched, count(f.id_track) AS n_with_features
    FROM landed_posts p
    LEFT JOIN join_search_hits m ON p.id_tweet = m.id_tweet
    LEFT JOIN read_feature_pages f ON m.id_track = f.id_track
    GROUP BY page_id
)
SELECT to_timestamp(floor(epoch(fetched_at) / 1800) * 1800) AS run_start, count(*) AS n_pages,
    coalesce(sum(n), 0)::BIGINT AS n_delivered,
    coalesce(sum(n_posts), 0)::BIGINT AS n_posts,
    coalesce(sum(n_with_text), 0)::BIGINT AS n_with_text,
    coalesce(sum(n_matched), 0)::BIGINT AS n_matched,
    coalesce(sum(n_with_features), 0)::BIGINT AS n_with_features
FROM post_pages LEFT JOIN delivered USING (page_id) LEFT JOIN survived USING (page_id)
GROUP BY run_start

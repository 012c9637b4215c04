-- uses: landed_posts, landed_searches
SELECT text_tweet, count(*) AS n_posts, max(id_tweet) AS newest_id
FROM landed_posts ANTI JOIN landed_searches ON text_tweet = query_text
WHERE trim(text_tweet) != ''
GROUP BY text_tweet

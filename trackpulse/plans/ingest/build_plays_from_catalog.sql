-- uses: delivery_plays, latest_posts
SELECT * EXCLUDE (fetched_at) FROM delivery_plays SEMI JOIN latest_posts USING (id_tweet, fetched_at)

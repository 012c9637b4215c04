-- uses: latest_posts
SELECT id_tweet, text_tweet, posted_at AS created_at
FROM latest_posts
WHERE NOT regexp_matches(regexp_replace(stripped, '\p{Latin}', '', 'g'), '\p{L}')

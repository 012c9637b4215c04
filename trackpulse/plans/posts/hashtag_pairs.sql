-- uses: latest_posts
WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT id_tweet, unnest(other_tags) AS tag FROM latest_posts)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(*) FROM latest_posts) / (a.n * b.n) AS lift
FROM tags a JOIN tags b ON a.id_tweet = b.id_tweet AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 2

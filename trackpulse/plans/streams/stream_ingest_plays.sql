-- uses: delivery_plays
WITH winners AS (
    SELECT * EXCLUDE (fetched_at) FROM delivery_plays
    QUALIFY row_number() OVER (PARTITION BY id_tweet ORDER BY fetched_at DESC) = 1
)
SELECT * FROM plays ANTI JOIN winners USING (id_tweet)
UNION ALL SELECT * FROM winners

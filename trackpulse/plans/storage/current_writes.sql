-- Each post's latest write in the history.
SELECT * FROM play_history
QUALIFY row_number() OVER (PARTITION BY id_tweet ORDER BY row_id DESC) = 1

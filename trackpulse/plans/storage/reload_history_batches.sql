SELECT * EXCLUDE (row_id, batch_id), batch_id, count(*) OVER (PARTITION BY id_tweet) AS n_writes
FROM play_history
WHERE batch_id >= '20230102000000' AND batch_id < '20230110000000'
QUALIFY row_number() OVER (PARTITION BY id_tweet ORDER BY row_id DESC) = 1

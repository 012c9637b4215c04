SELECT *, batch_id < '20230110000000' AS in_snapshot,
    if(in_snapshot, count(*) OVER (PARTITION BY id_tweet, in_snapshot), 1) AS n_writes
FROM play_history
QUALIFY NOT in_snapshot OR row_id = max(row_id) OVER (PARTITION BY id_tweet, in_snapshot)

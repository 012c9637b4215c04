-- uses: current_writes, upsert_plays
SELECT h.batch_id, count(*) AS n_rows,
    count(*) FILTER (outcome IS NULL) AS n_superseded,
    count(*) FILTER (outcome = 'inserted') AS n_missing,
    count(*) FILTER (outcome = 'unchanged') AS n_same,
    count(*) FILTER (outcome = 'updated') AS n_different,
    n_missing > 0 OR n_different > 0 AS needs_reload
FROM play_history h
LEFT JOIN (SELECT row_id, outcome FROM current_writes JOIN upsert_plays USING (id_tweet)) USING (row_id)
GROUP BY h.batch_id

-- uses: current_writes
WITH incoming AS (SELECT * EXCLUDE (row_id, batch_id) FROM current_writes)
SELECT *, 'kept' AS outcome FROM plays ANTI JOIN incoming USING (id_tweet)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN plays USING (id_tweet)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM plays)
UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM plays) SEMI JOIN plays USING (id_tweet)

-- uses: extract_batch_csv
SELECT * FROM (SELECT *, (SELECT max(id_tweet) FROM plays) AS since_id FROM extract_batch_csv)
WHERE since_id IS NULL OR id_tweet > since_id

-- uses: extract_batch_csv
SELECT * FROM plays ANTI JOIN extract_batch_csv USING (id_tweet)
UNION ALL SELECT * FROM extract_batch_csv

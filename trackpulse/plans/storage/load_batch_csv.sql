-- uses: read_batch_csv
WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no, problem)
    FROM read_batch_csv
    WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY id_tweet ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM plays ANTI JOIN winners USING (id_tweet)
UNION ALL SELECT * FROM winners

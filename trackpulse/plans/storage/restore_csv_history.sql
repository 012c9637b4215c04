-- uses: read_batch_csv, extract_batch_csv
WITH staged AS (
    SELECT r.* EXCLUDE (file_name, problem), line_id, regexp_replace(file_name, '\.csv$', '') AS batch_id
    FROM read_batch_csv r JOIN batch_lines USING (file_name, line_no)
    WHERE problem IS NULL
), records AS (
    SELECT * FROM staged WHERE batch_id != '20230110150000' OR NOT EXISTS (FROM extract_batch_csv)
    UNION ALL BY NAME
    SELECT *, '20230110150000' AS batch_id FROM extract_batch_csv
)
SELECT * EXCLUDE (line_no, line_id), count(*) OVER (PARTITION BY id_tweet) AS n_writes
FROM records
WHERE batch_id >= '20230109000000' AND batch_id < '20230111000000'
QUALIFY row_number() OVER (PARTITION BY id_tweet ORDER BY batch_id DESC, line_no DESC, line_id DESC) = 1

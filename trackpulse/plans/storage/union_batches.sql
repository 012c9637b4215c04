-- uses: read_batch_csv
SELECT 'history' AS origin, row_id, batch_id, NULL::VARCHAR AS file_name, NULL::INT AS line_no,
    * EXCLUDE (row_id, batch_id)
FROM play_history
UNION ALL SELECT 'staged', NULL, NULL, * EXCLUDE (problem) FROM read_batch_csv WHERE problem IS NULL

-- uses: data_table_view
SELECT id_tweet, row_no, (row_no + 99) // 100 AS page_no, artists_name, created_at
FROM (
    SELECT *, row_number() OVER (ORDER BY artists_name NULLS LAST,
        strptime(created_at, '%m/%d/%Y %H:%M:%S') DESC NULLS LAST, id_tweet) AS row_no
    FROM data_table_view
)

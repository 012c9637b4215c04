SELECT batch_id,
    CASE WHEN regexp_full_match(batch_id, '\d{14}')
        THEN try_strptime(batch_id, '%Y%m%d%H%M%S') AT TIME ZONE 'UTC' END AS run_at,
    count(*) AS n_records, sum(length(csv_text))::BIGINT AS n_chars
FROM (SELECT regexp_replace(file_name, '\.csv$', '') AS batch_id, * FROM batch_lines WHERE line_no > 1)
GROUP BY batch_id

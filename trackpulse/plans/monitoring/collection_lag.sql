-- uses: cleaned_deliveries
WITH numbered AS (
    SELECT fetched_at, (epoch_ms(fetched_at) - epoch_ms(posted_at)) / 1000 AS waited,
        row_number() OVER (PARTITION BY id_tweet ORDER BY fetched_at) = 1 AS is_new
    FROM cleaned_deliveries
)
SELECT to_timestamp(floor(epoch(fetched_at) / 1800) * 1800) AS run_start,
    count(*) AS n_delivered,
    count(*) FILTER (is_new) AS n_new,
    count(*) FILTER (is_new AND waited > 1800) AS n_late,
    avg(waited) FILTER (is_new) AS avg_lag_seconds,
    max(waited) FILTER (is_new) AS max_lag_seconds,
    count(*) FILTER (NOT is_new) AS n_repeats
FROM numbered
GROUP BY run_start

WITH cells AS (
    SELECT *, try_cast(cell AS DOUBLE) AS number, column_name NOT IN (
        'text_tweet', 'created_at', 'url_tweet', 'id_track', 'name', 'popularity', 'artists_id',
        'artists_name') AS is_measure
    FROM (SELECT id_tweet, COLUMNS(* EXCLUDE (id_tweet))::VARCHAR FROM plays)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id_tweet))))
), checked AS (
    SELECT *, is_measure AND count(cell) OVER (PARTITION BY id_tweet, is_measure) = 0 AS bare,
        CASE
            WHEN column_name = 'popularity' THEN number BETWEEN 0 AND 100
            WHEN column_name = 'key' THEN number BETWEEN -1 AND 11
            WHEN column_name = 'loudness' THEN number BETWEEN -60 AND 0
            WHEN column_name = 'time_signature' THEN number BETWEEN 3 AND 7
            WHEN column_name = 'mode' THEN number IN (0, 1)
            WHEN column_name IN ('tempo', 'duration_ms') THEN number > 0
            WHEN is_measure THEN number BETWEEN 0 AND 1
        END AS in_range
    FROM cells
)
SELECT DISTINCT id_tweet, if(bare, 'measures', column_name) AS column_name,
    if(NOT in_range, 'out_of_range', 'missing') AS problem
FROM checked
WHERE coalesce(cell, '') = '' OR NOT in_range

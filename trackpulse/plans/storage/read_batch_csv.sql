WITH split AS (
    SELECT file_name, line_no,
        regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^,"][^,]*|),){21,22}') AS fits,
        [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1)] AS fields
    FROM batch_lines
    WHERE line_no > 1
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(fields[1], '\d+') THEN try_cast(fields[1] AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(fields[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
            THEN try_cast(fields[3] || '+00' AS TIMESTAMPTZ) END AS posted_at,
        [CASE WHEN regexp_full_match(f, '[+-]?\d+(\.0*)?') THEN try_cast(f AS INT) END FOR f IN fields] AS ints,
        [CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(f AS FLOAT)) THEN try_cast(f AS FLOAT) END FOR f IN fields] AS floats
    FROM split
), checked AS (
    SELECT *, CASE
        WHEN NOT fits THEN 'field_count'
        WHEN id IS NULL THEN 'bad_id'
        WHEN fields[3] IS NOT NULL AND posted_at IS NULL
            OR true IN [fields[n] IS NOT NULL AND ints[n] IS NULL FOR n IN [7, 12, 20, 21]]
            OR true IN [fields[n] IS NOT NULL AND floats[n] IS NULL
                FOR n IN [10, 11, 13, 14, 15, 16, 17, 18, 19, 22]]
            THEN 'bad_value'
        END AS problem
    FROM typed
), accepted AS (
    SELECT file_name, line_no, id AS id_tweet, fields[2] AS text_tweet, posted_at AS created_at,
        fields[4] AS url_tweet, fields[5] AS id_track, fields[6] AS name, ints[7] AS popularity,
        fields[8] AS artists_id, fields[9] AS artists_name, floats[10] AS danceability,
        floats[11] AS energy, ints[12] AS key, floats[13] AS loudness, floats[14] AS speechiness,
        floats[15] AS acousticness, floats[16] AS instrumentalness, floats[17] AS liveness,
        floats[18] AS valence, floats[19] AS tempo, ints[20] AS duration_ms,
        ints[21] AS time_signature, floats[22] AS mode
    FROM checked
    WHERE problem IS NULL
)
SELECT * FROM (SELECT file_name, line_no, problem FROM checked) LEFT JOIN accepted USING (file_name, line_no)

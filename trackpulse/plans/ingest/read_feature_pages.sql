-- uses: landed_responses
WITH elements AS (
    SELECT response_id, unnest(listed) AS element, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, answer -> '$.audio_features[*]' AS listed FROM landed_responses WHERE service = 'features')
), latest AS (
    SELECT element ->> 'id' AS id_track, *
    FROM elements
    WHERE id_track IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_track ORDER BY response_id DESC, place DESC) = 1
)
SELECT id_track, response_id AS lookup_id, unnest(from_json(element, '{
    "danceability": "DOUBLE", "energy": "DOUBLE", "key": "INT", "loudness": "DOUBLE",
    "speechiness": "DOUBLE", "acousticness": "DOUBLE", "instrumentalness": "DOUBLE",
    "liveness": "DOUBLE", "valence": "DOUBLE", "tempo": "DOUBLE", "duration_ms": "INT",
    "time_signature": "INT", "mode": "INT"}'))
FROM latest

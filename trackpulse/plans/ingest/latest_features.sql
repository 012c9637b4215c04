-- Each track's measures as they were last fetched.
SELECT * FROM track_features
QUALIFY row_number() OVER (PARTITION BY id_track ORDER BY fetched_at DESC) = 1

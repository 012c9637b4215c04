SELECT coalesce(d, -1)::INT AS day_of_week, coalesce(h, -1)::INT AS hour_of_day, count(*) AS n_plays,
    avg(energy) AS avg_energy, avg(danceability) AS avg_danceability, avg(valence) AS avg_valence,
    avg(tempo) AS avg_tempo, sum(duration_ms) / 3600000 AS hours_played
FROM (
    SELECT *, isodow(created_at AT TIME ZONE 'UTC') AS d, hour(created_at AT TIME ZONE 'UTC') AS h
    FROM plays
    WHERE created_at IS NOT NULL
)
GROUP BY ROLLUP (d, h)
HAVING count(*) > 0

WITH paused AS (
    SELECT id_track, created_at,
        epoch_ms(created_at) - epoch_ms(lag(created_at) OVER (PARTITION BY id_track ORDER BY created_at)) AS pause
    FROM plays
    WHERE created_at IS NOT NULL AND id_track IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY id_track ORDER BY created_at) AS burst_no
    FROM paused
)
SELECT id_track, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS n_plays
FROM numbered
GROUP BY id_track, burst_no
HAVING count(*) >= 2

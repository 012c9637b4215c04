SELECT to_timestamp(floor(epoch(created_at) / 1800) * 1800) AS window_start, id_track,
    count(DISTINCT id_tweet) AS n_plays, max(popularity) AS max_popularity
FROM play_history
WHERE created_at IS NOT NULL AND id_track IS NOT NULL
GROUP BY ALL

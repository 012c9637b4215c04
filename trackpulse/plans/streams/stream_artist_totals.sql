-- uses: current_writes
SELECT artist_id, count(*) AS n_plays, avg(popularity) AS avg_popularity, avg(energy) AS avg_energy
FROM (
    SELECT *, unnest(list_distinct(regexp_extract_all(translate(artists_id, '{}', ''), '[^,]+'))) AS artist_id
    FROM current_writes
)
GROUP BY artist_id

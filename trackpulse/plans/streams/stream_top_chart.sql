-- uses: current_writes
SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, id_tweet DESC)::INT AS chart_rank,
    id_tweet, id_track, name, popularity
FROM current_writes
QUALIFY chart_rank <= 20

SELECT row_number() OVER (ORDER BY id_tweet DESC)::INT AS chart_rank, id_tweet, name,
    left(name, 10) || '...' AS label, popularity
FROM plays
QUALIFY chart_rank <= 10

-- uses: build_plays_from_catalog
SELECT row_number() OVER (ORDER BY energy DESC NULLS LAST, id_tweet DESC)::INT AS chart_rank, *
FROM (
    SELECT id_tweet, strftime(created_at AT TIME ZONE 'UTC', '%m/%d/%Y %H:%M:%S') AS created_at,
        url_tweet, name, translate(artists_name, '{}', '') AS artists_name, popularity,
        round_even(energy::DOUBLE * 100, 3) AS energy
    FROM build_plays_from_catalog
)
QUALIFY chart_rank <= 10

-- uses: page_deliveries
SELECT * EXCLUDE (entities),
    coalesce(len(entities.hashtags), 0)::INT AS n_hashtags,
    coalesce(len(entities.cashtags), 0)::INT AS n_cashtags,
    coalesce(len(entities.mentions), 0)::INT AS n_mentions,
    coalesce(len(entities.urls), 0)::INT AS n_urls
FROM page_deliveries

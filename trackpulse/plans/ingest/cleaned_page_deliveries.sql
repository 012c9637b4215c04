-- Every readable post on the landed pages, with its cleaned text and time.
-- uses: page_deliveries
WITH spanned AS (
    SELECT *, list_filter(
        list_concat(
            [[e.start, e."end"] FOR e IN entities.cashtags],
            [[e.start, e."end"] FOR e IN entities.hashtags],
            [[e.start, e."end"] FOR e IN entities.mentions],
            [[e.start, e."end"] FOR e IN entities.urls]),
        lambda s: s[1] >= 0 AND s[2] >= 0) AS spans
    FROM page_deliveries
), cut AS (
    SELECT *, list_reduce(
        list_prepend(
            {back: 0, place: 0, stop: 0, rest: text},
            list_sort(list_transform(spans, lambda s, i: {back: -s[1], place: i, stop: s[2], rest: ''}))),
        lambda a, s: {back: 0, place: 0, stop: 0,
            rest: substr(a.rest, 1, -s.back) || substr(a.rest, s.stop::BIGINT + 2)}).rest AS stripped
    FROM spanned
)
SELECT * EXCLUDE (spans),
    regexp_replace(regexp_replace(stripped, '[^\x00-\x7F]', '', 'g'), '[^A-Za-z0-9]+', ' ', 'g') AS text_tweet,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z')
        THEN try_cast(created_at AS TIMESTAMPTZ) END AS posted_at
FROM cut

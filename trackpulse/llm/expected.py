"""DuckDB reference SQL for testing the queries. Reads from views named after the input tables."""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_WORDS_SQL = f"regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), {_WORD_PATTERN})"

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, words[place : place + 12] AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place FROM items)
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
), places AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + len(passage))) AS hit
    FROM places JOIN windows ON word = passage[1] AND ahead[1 : len(passage)] = passage
), found AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN found USING (row_no)
"""

# Expected values for each page after a write/read round trip. Record locations are omitted because
# they depend on which tasks wrote the records.
CAPTURE_SUMMARIES_SQL = """
WITH captures AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, place, 5))::INT]
        FOR place IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(nullif(first_id, page_id) IS NULL, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM captures
"""

# The verdict is null when no rule matches; those pages fall back to the model.
RULE_VERDICTS_SQL = f"""
WITH rules(verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses AS (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(site || prefix) DESC) = 1
"""

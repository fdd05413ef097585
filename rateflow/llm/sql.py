"""DuckDB reference implementations of the corpus queries expressible in SQL, used by tests to verify results."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT false AS is_item, row_number() OVER () AS row_id, doc_id AS id, text FROM documents
    UNION ALL SELECT true, NULL, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT is_item, row_id, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, array_to_string(words[i:i + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS i FROM split WHERE is_item AND len(words) > 0)
), stretches AS (
    SELECT row_id, unnest(range(1, len(words) - width + 2)) AS i,
        unnest([array_to_string(words[j:j + width - 1], ' ') FOR j IN range(1, len(words) - width + 2)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listing
    FROM (SELECT row_id, item_id, unnest(range(i, i + width)) AS word FROM stretches JOIN windows USING (phrase))
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listing, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_id) WHERE NOT is_item
"""

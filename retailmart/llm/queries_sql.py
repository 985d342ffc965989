"""DuckDB reference implementations, over the same tables, of the text queries that can be expressed in SQL.

The statements use brute-force all-pairs comparisons for simplicity and are only suitable for small tables.
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

CONTAMINATION_REPORT = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, width, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
places AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place, width,
           unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM places JOIN windows USING (width, run)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items,
           count(DISTINCT word) FILTER ((doc_id, word - 1) NOT IN (SELECT (doc_id, word) FROM hits)) AS n_spans
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated,
       coalesce(n_spans, 0) AS n_spans
FROM texts LEFT JOIN totals USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
entries AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN entries USING (doc_id) GROUP BY doc_id),
sized AS (FROM entries JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reached AS (
    SELECT doc_id, doc_id AS target FROM sizes
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON target = links.doc_id)
SELECT doc_id, n_shingles, min(target) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY sizes.doc_id, n_shingles
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, learn, unnest(list_append({_WHITESPACE_SPLIT_WORDS}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE learn GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, train_tokens
"""

HAMMING_NEIGHBOURS = """
WITH codes AS (
    SELECT vec_id,
           list_where(range(len(embedding)), [coalesce(x > 0 AND NOT isnan(x), false) FOR x IN embedding]) AS ones
    FROM embeddings WHERE len(embedding) > 0),
distances AS (
    SELECT q.vec_id AS query_id, n.vec_id AS neighbor_id,
           (len(q.ones) + len(n.ones) - 2 * len(list_intersect(q.ones, n.ones)))::INTEGER AS distance
    FROM codes q, codes n WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INTEGER AS rank,
       neighbor_id, distance
FROM distances QUALIFY rank <= 10
"""

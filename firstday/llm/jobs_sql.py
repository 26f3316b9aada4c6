"""DuckDB equivalents of the corpus jobs that can be expressed entirely in SQL."""

EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY body)
"""

_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_REPORT_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS_EXPR} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[n : n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
),
places AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[n : n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM places JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

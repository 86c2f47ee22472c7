WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id AS item_id, words, least(10, len(words)) AS width FROM worded WHERE side = 'item' AND len(words) > 0
), item_windows AS (
    SELECT DISTINCT item_id, width, unnest([array_to_string(words[p:p + width - 1], ' ')
                                            FOR p IN range(1, len(words) - width + 2)]) AS passage
    FROM items
), document_windows AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[p:p + width - 1], ' ') FOR p IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM worded WHERE side = 'document')
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
          FROM document_windows JOIN item_windows USING (width, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE side = 'document'

WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME
          SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, width, unnest([
        array_to_string(words[first:first + width - 1], ' ')
        FOR first IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT doc_id, unnest(firsts) AS first, unnest([
        array_to_string(words[start:start + width - 1], ' ') FOR start IN firsts]) AS phrase
    FROM (SELECT *, generate_series(1, len(words) - width + 1) AS firsts
          FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
                FROM texts WHERE NOT is_item))
), hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + width)) AS word
    FROM document_windows JOIN item_windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
           AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
GROUP BY doc_id, n_words

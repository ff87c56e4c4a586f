WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           generate_series(1, len(words)) AS places
    FROM documents
), windows AS (
    SELECT doc_id, unnest(places) AS place, unnest(words) AS word,
           unnest([array_to_string(words[first:first + 34], ' ')
                   FOR first IN generate_series(1, len(words) - 34)]) AS passage
    FROM texts
), judged AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
        AS is_removed
    FROM judged
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id

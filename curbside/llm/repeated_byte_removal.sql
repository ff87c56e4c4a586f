WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes,
           generate_series(1, octet_length(bytes)) AS places
    FROM documents
), suffixes AS (
    SELECT doc_id, unnest(places) AS place, unnest([bytes[first:first + 49] FOR first IN places]) AS head
    FROM texts
), judged AS (
    SELECT doc_id, place, hex(head[1:1]) AS byte,
           octet_length(head) = 50 AND min(doc_id) OVER (PARTITION BY head) < doc_id AS is_repeat
    FROM suffixes
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (in_order ROWS 49 PRECEDING) AS is_removed,
           bool_or(is_repeat) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
               AS follows_removed
    FROM judged
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id

WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), words AS (
    SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM words
), tests AS (
    SELECT item_id, passage, len(passage) AS size FROM windows WHERE item_id IS NOT NULL AND (size = 13 OR position = 1)
), occurrences AS (
    SELECT doc_id, position, passage[:size] AS passage FROM windows, (SELECT DISTINCT size FROM tests)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, position + unnest(range(size)) AS hit FROM occurrences JOIN tests USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL

WITH split AS (
    SELECT id, is_item, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark
    )
), words AS (
    SELECT id, is_item, text_no, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), widths AS (
    SELECT DISTINCT least(size, 13) AS width FROM words WHERE is_item
), windows AS (
    SELECT id, is_item, place, width, array_to_string(ahead[1:width], ' ') AS passage
    FROM (
        SELECT *, list(word) OVER (
            PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS ahead
        FROM words
    ), widths
    WHERE len(ahead) >= width AND (NOT is_item OR width = least(size, 13))
), hits AS (
    SELECT doc.id AS doc_id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals ON id = doc_id
WHERE NOT is_item

WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place = 0 OR place + 5 <= size
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one.doc_id AS src, other.doc_id AS dst
    FROM (FROM shingles JOIN sizes USING (doc_id)) one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) other USING (shingle)
    GROUP BY src, dst, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reachable JOIN links ON other = src
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, size

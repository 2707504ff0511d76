WITH requests AS (
    SELECT *, regexp_extract_all(q, '"([^"]*)"', 1) AS phrases,
           regexp_split_to_array(regexp_replace(q, '"[^"]*"', ' ', 'g'), '[\t-\r\p{Z}\x{FEFF}]')
               AS loose_words
    FROM {{paged_requests}}
), pieces AS (
    SELECT request_id, unnest(loose_words) AS text, text LIKE '-%' AS excluded FROM requests
    UNION ALL SELECT request_id, unnest(phrases), false FROM requests
)
SELECT DISTINCT * FROM {{search_terms pieces}}

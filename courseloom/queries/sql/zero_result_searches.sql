WITH logged AS (FROM browse_requests),
unfiltered AS (
    WITH browse_requests AS (
        SELECT * REPLACE ('' AS language, '' AS level, '' AS source_name, '' AS category) FROM logged
    )
    FROM {{search_totals}}
)
SELECT lower({{trimmed q}}) AS search_text,
       count(*) AS requests,
       count(*) FILTER (filtered.total = 0) AS empty_requests,
       max(unfiltered.total) AS unfiltered_total
FROM {{paged_requests}}
JOIN {{search_totals}} AS filtered USING (request_id)
JOIN unfiltered USING (request_id)
WHERE search_text <> ''
GROUP BY search_text
HAVING empty_requests > 0

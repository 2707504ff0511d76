WITH totals AS (
    SELECT request_id, total, pages FROM {{browse_totals}} UNION ALL FROM {{search_totals}}
), listed AS (
    SELECT request_id, list(course_id ORDER BY position) AS ids, list(title ORDER BY position) AS names
    FROM (FROM {{browse_catalog}} UNION ALL FROM {{search_catalog}})
    GROUP BY request_id
)
SELECT request_id, page, page_size, total, pages,
       coalesce(ids, []) AS course_ids, coalesce(names, []) AS titles
FROM {{paged_requests}} JOIN totals USING (request_id) LEFT JOIN listed USING (request_id)

SELECT request_id, count(course_id) AS total,
       CASE WHEN page_size > 0 THEN greatest(1, ceil(total / page_size))::BIGINT END AS pages
FROM {{paged_requests}} LEFT JOIN {{search_matches}} USING (request_id)
WHERE q <> ''
GROUP BY request_id, page_size

SELECT request_id, page, page_size, count(course_id) AS total,
       CASE WHEN page_size > 0 THEN greatest(1, ceil(total / page_size))::BIGINT END AS pages
FROM {{paged_requests}} AS request LEFT JOIN courses ON {{passes_filters}}
WHERE q = ''
GROUP BY request_id, page, page_size

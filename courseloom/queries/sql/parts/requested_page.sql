SELECT request_id, position, shown.*
FROM $1 JOIN {{paged_requests}} USING (request_id) JOIN {{public_courses}} AS shown USING (course_id)
WHERE page > 0 AND page_size > 0 AND position BETWEEN (page - 1) * page_size + 1 AND page * page_size

WITH requests AS (
    SELECT DISTINCT request_id, course_id AS sent FROM course_requests WHERE route = 'detail'
)
SELECT request_id,
       CASE
           WHEN course_id IS NOT NULL THEN 'found'
           WHEN sent SIMILAR TO '[0-9a-fA-F]{24}' THEN 'not_found'
           ELSE 'invalid'
       END AS status,
       shown.*
FROM requests
LEFT JOIN {{public_courses}} AS shown
    ON course_id = lower(sent) AND sent SIMILAR TO '[0-9a-fA-F]{24}'

WITH requests AS (
    SELECT DISTINCT request_id, course_id, least(coalesce({{whole_number list_limit}}, 10), 50) AS size
    FROM course_requests
    WHERE route = 'similar' AND course_id SIMILAR TO '[0-9a-fA-F]{24}'
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY entries.position) AS position,
       count(*) OVER (PARTITION BY request_id) AS total,
       shown.*
FROM requests
JOIN {{list_entries}} AS entries USING (course_id)
JOIN {{public_courses}} AS shown ON shown.course_id = similar_id
WHERE entries.position <= size

WITH counts AS (
    SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS view_date, courses.course_id, title,
           count(DISTINCT request_id) AS views
    FROM course_requests JOIN courses ON courses.course_id = lower(course_requests.course_id)
    WHERE route = 'detail'
    GROUP BY ALL
)
SELECT view_date,
       row_number() OVER (PARTITION BY view_date ORDER BY views DESC, course_id) AS position,
       course_id, title, views
FROM counts
QUALIFY position <= 10

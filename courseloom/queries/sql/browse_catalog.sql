WITH ranked AS (
    SELECT request_id, course_id,
           row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC NULLS LAST, course_id)
               AS position
    FROM {{paged_requests}} AS request JOIN courses ON {{passes_filters}}
    WHERE q = ''
)
FROM {{requested_page ranked}}

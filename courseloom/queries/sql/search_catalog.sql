WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY relevance DESC, course_id)
               AS position
    FROM {{search_matches}}
)
FROM {{requested_page ranked}}

WITH texts AS (
    SELECT course_id, 'title' AS field, title AS text FROM $1
    UNION ALL SELECT course_id, 'description', short_description FROM $1
    UNION ALL SELECT course_id, 'keyword', unnest(keywords) FROM $1
)
SELECT term, course_id,
       count(*) FILTER (field = 'title') AS title_tf,
       count(*) FILTER (field = 'description') AS description_tf,
       count(*) FILTER (field = 'keyword') AS keyword_tf,
       count(*) AS tf
FROM {{search_terms texts}}
GROUP BY ALL

SELECT course_id AS src, similar_id AS dst, min(position) AS position
FROM {{list_entries}}
WHERE course_id <> similar_id
  AND course_id IN (SELECT course_id FROM courses)
  AND similar_id IN (SELECT course_id FROM courses)
GROUP BY ALL

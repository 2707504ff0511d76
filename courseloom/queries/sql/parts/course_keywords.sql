FROM (SELECT course_id, language, unnest(keywords) AS keyword FROM courses)
WHERE keyword NOT IN ('', 'unknown', 'Unknown')

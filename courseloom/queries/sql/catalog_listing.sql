SELECT course_id, title, language, source.name AS source_name, count(*) OVER () AS total
FROM courses

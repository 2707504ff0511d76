SELECT course_id, source.name AS source_name, source.url AS source_url, access_link, title,
       short_description, keywords, language, level, external_id, last_updated, created_at,
       updated_at
FROM courses

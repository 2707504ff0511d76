SELECT course_id,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, course_id) AS position,
       (position + 19) // 20 AS page,
       language,
       row_number() OVER (PARTITION BY language ORDER BY created_at DESC NULLS LAST, course_id)
           AS language_position,
       (language_position + 19) // 20 AS language_page
FROM courses

SELECT coalesce(lower(trim(language, ' ')), '') AS language,
       count(*) AS courses,
       count(*) FILTER (course_id IN (SELECT course_id FROM {{similarity_corpus}})) AS in_corpus,
       count(*) FILTER (course_id IN (SELECT course_id FROM {{featurised}})) AS featurised,
       count(*) FILTER (course_id IN (SELECT course_id FROM stored_neighbours)) AS with_list,
       count(*) FILTER (course_id IN (SELECT src FROM {{course_links}} WHERE position <= 10))
           AS served
FROM courses
GROUP BY ALL

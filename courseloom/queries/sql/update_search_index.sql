WITH merged AS (
    SELECT {'stored_id': stored_id, 'link': access_link} AS course_id, *
    FROM {{catalog_after_market_import}}
), stored AS (
    SELECT * REPLACE ({'stored_id': course_id, 'link': access_link} AS course_id) FROM courses
), counts AS (
    SELECT course_id AS course, term, coalesce(earlier.tf, 0) AS old_tf,
           coalesce(later.tf, 0) AS new_tf
    FROM {{index_entries stored}} AS earlier
    FULL JOIN {{index_entries merged}} AS later USING (course_id, term)
)
SELECT course.stored_id, course.link AS access_link, term, old_tf, new_tf
FROM counts
WHERE old_tf <> new_tf

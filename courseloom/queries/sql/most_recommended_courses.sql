SELECT language,
       row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, course_id) AS position,
       course_id, count(*) AS recommended_by, count(*) FILTER (place = 1) AS first_choice_of
FROM {{course_links}} AS links(src, dst, place) JOIN courses ON course_id = dst
WHERE place <= 10
GROUP BY language, course_id
QUALIFY position <= 20

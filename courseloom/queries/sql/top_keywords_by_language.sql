SELECT language,
       row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, keyword) AS position,
       keyword, count(*) AS occurrences, count(DISTINCT course_id) AS courses
FROM {{course_keywords}}
WHERE language <> ''
GROUP BY language, keyword
QUALIFY position <= 20

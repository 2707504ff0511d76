SELECT src AS course_id,
       list(dst ORDER BY score DESC, dst DESC) AS ids,
       list(score ORDER BY score DESC) AS cosines
FROM (FROM $1 QUALIFY row_number() OVER (PARTITION BY src ORDER BY score DESC, dst) <= 5)
GROUP BY src

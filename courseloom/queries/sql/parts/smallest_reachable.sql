WITH RECURSIVE reached(course_id, smallest) AS (
    SELECT src, src FROM $1
    UNION
    SELECT dst, smallest FROM reached JOIN $1 ON src = course_id WHERE smallest < dst
)
SELECT course_id, min(smallest) AS smallest FROM reached GROUP BY course_id

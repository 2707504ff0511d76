WITH texts AS (
    SELECT course_id, lower(trim(language, ' ')) AS language,
           regexp_replace(
               trim(concat(short_description, ' ', array_to_string(keywords, ' ')), ' '),
               '[\t-\r ]+', ' ', 'g'
           ) AS text
    FROM courses
)
FROM texts
WHERE language <> '' AND length(text) >= 80

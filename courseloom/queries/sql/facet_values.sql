WITH stored AS (
    SELECT 'language' AS facet, language AS stored_value FROM courses
    UNION SELECT 'level', level FROM courses
    UNION SELECT 'source', source.name FROM courses
    UNION SELECT 'category', unnest(keywords) FROM courses
), offered AS (SELECT facet, {{trimmed stored_value}} AS value FROM stored)
SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY value COLLATE en, value) AS position,
       value
FROM offered
WHERE value <> ''

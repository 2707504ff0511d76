SELECT grouping(language) = 0 AS by_language, grouping(level) = 0 AS by_level,
       grouping(source_name) = 0 AS by_source, language, level, source_name, count(*) AS n
FROM {{flat_courses}}
GROUP BY CUBE (language, level, source_name)

WITH facets AS (
    SELECT request_id, unnest(['language', 'level', 'source']) AS facet,
           unnest([language, level, source_name]) AS value
    FROM {{search_matches}} JOIN {{public_courses}} USING (course_id)
)
SELECT *, count(*) AS n FROM facets GROUP BY ALL

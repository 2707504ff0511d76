WITH stored AS (SELECT * EXCLUDE (created_at, updated_at) FROM {{flat_courses}}),
conformed AS (
    SELECT * REPLACE (
        coalesce(nullif({{trimmed source_name}}, ''), 'unknown') AS source_name,
        coalesce(nullif({{trimmed source_url}}, ''), 'unknown') AS source_url,
        coalesce(nullif({{trimmed access_link}}, ''), 'unknown') AS access_link,
        coalesce(nullif({{trimmed title}}, ''), 'unknown') AS title,
        coalesce(nullif({{trimmed short_description}}, ''), 'unknown') AS short_description,
        coalesce(nullif({{trimmed language}}, ''), 'unknown') AS language,
        coalesce(nullif({{trimmed level}}, ''), 'unknown') AS level,
        coalesce(keywords, []) AS keywords,
        coalesce(external_id, '') AS external_id
    )
    FROM stored
)
SELECT conformed.*, conformed IS DISTINCT FROM stored AS changed
FROM conformed JOIN stored USING (course_id)

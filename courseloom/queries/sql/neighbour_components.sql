WITH edges AS MATERIALIZED (
    SELECT unnest([src, dst]) AS src, unnest([dst, src]) AS dst FROM {{course_links}}
)
SELECT course_id, coalesce(smallest, course_id) AS component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM courses LEFT JOIN {{smallest_reachable edges}} USING (course_id)

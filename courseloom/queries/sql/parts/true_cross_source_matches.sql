WITH sourced AS (
    SELECT course_id, lower({{trimmed source.name}}) AS source_key
    FROM courses SEMI JOIN {{featurised}} USING (course_id)
    WHERE source_key <> ''
), best AS (
    SELECT src AS course_id, dst AS match_id, other.source_key AS match_source, score
    FROM {{similar_edges}}
    JOIN sourced AS own ON own.course_id = src
    JOIN sourced AS other ON other.course_id = dst
    WHERE own.source_key <> other.source_key
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY score DESC, dst) = 1
)
FROM sourced LEFT JOIN best USING (course_id)

WITH settled AS (
    SELECT course_id
    FROM courses SEMI JOIN {{featurised}} USING (course_id)
    WHERE updated_at < TIMESTAMPTZ '2024-11-01 00:00:00+00'
), stale AS (
    FROM {{list_entries}} ANTI JOIN settled ON settled.course_id = similar_id
), kept AS (
    FROM stored_neighbours SEMI JOIN settled USING (course_id) ANTI JOIN stale USING (course_id)
    WHERE len(similar_ids) = len(scores)
)
SELECT course_id, 'kept' AS action, similar_ids, scores FROM kept
UNION ALL
SELECT course_id, 'recomputed', similar_ids, scores
FROM {{true_nearest_courses}} ANTI JOIN kept USING (course_id)

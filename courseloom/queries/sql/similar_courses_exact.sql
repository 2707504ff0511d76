WITH edges AS (FROM {{similar_edges}} WHERE score >= 0.30)
SELECT course_id, coalesce(ids, []) AS similar_ids, coalesce(cosines, []) AS scores
FROM {{featurised}} LEFT JOIN {{top_five edges}} USING (course_id)

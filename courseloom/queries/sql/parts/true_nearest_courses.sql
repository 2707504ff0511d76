WITH edges AS {{similar_edges}}
SELECT course_id, language, coalesce(ids, []) AS similar_ids, coalesce(cosines, []) AS scores
FROM {{featurised}} LEFT JOIN {{top_five edges}} USING (course_id)

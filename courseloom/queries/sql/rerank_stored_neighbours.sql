WITH pairs AS (
    SELECT unnest([course_id, similar_id]) AS src, unnest([similar_id, course_id]) AS dst,
           stored_score
    FROM {{list_entries}}
    WHERE course_id <> similar_id AND stored_score >= 0.30 AND NOT isnan(stored_score)
), edges AS (SELECT src, dst, max(stored_score) AS score FROM pairs GROUP BY ALL)
SELECT course_id, coalesce(ids, []) AS similar_ids, coalesce(cosines, []) AS scores
FROM (SELECT course_id FROM stored_neighbours UNION SELECT src FROM edges)
LEFT JOIN {{top_five edges}} USING (course_id)

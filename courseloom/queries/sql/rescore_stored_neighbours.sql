WITH comparable AS (SELECT course_id FROM {{featurised}}),
cosines AS (
    SELECT course_id, similar_id, sum(contribution) AS total FROM {{stored_pair_terms}} GROUP BY ALL
)
SELECT course_id, position, similar_id, stored_score,
       CASE WHEN course_id IN (FROM comparable) AND similar_id IN (FROM comparable)
           THEN coalesce(total, 0)
       END AS cosine
FROM {{list_entries}} LEFT JOIN cosines USING (course_id, similar_id)

WITH withdrawn AS (
    SELECT coalesce(list(course_id), []) AS ids FROM courses WHERE source.name = 'Campus CSV'
), lists AS (
    SELECT course_id, similar_ids AS stored_ids,
           list_filter(similar_ids, lambda id: list_contains(ids, id) IS NOT true) AS kept_ids,
           list_filter(scores, lambda score, n: list_contains(ids, similar_ids[n]) IS NOT true)
               AS kept_scores
    FROM stored_neighbours, withdrawn
    WHERE NOT list_contains(ids, course_id)
), terms AS (
    SELECT course_id, count(*) AS n FROM {{index_entries courses}}, withdrawn
    WHERE NOT list_contains(ids, course_id)
    GROUP BY course_id
)
SELECT course_id,
       CASE
           WHEN source.name = 'Campus CSV' THEN 'deleted'
           WHEN len(kept_ids) < len(stored_ids) THEN 'pruned'
           ELSE 'kept'
       END AS action,
       kept_ids AS similar_ids, kept_scores AS scores, coalesce(n, 0) AS index_terms
FROM courses LEFT JOIN lists USING (course_id) LEFT JOIN terms USING (course_id)

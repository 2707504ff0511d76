SELECT course_id, generate_subscripts(similar_ids, 1) AS position,
       unnest(similar_ids) AS similar_id, scores[position] AS stored_score
FROM stored_neighbours

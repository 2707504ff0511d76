WITH features AS {{tfidf_features}}
SELECT pairs.course_id, similar_id, own.term, own.weight * other.weight AS contribution
FROM (SELECT DISTINCT course_id, similar_id FROM {{list_entries}}) AS pairs
JOIN features AS own USING (course_id)
JOIN features AS other ON other.course_id = similar_id AND other.term = own.term

WITH languages AS (SELECT course_id AS id, lower(trim(language, ' ')) AS language FROM courses)
SELECT course_id,
       count(owner.id) = 0 AS orphan,
       count(position) AS entries,
       count(position) - count(listed.id) AS dangling,
       count(*) FILTER (similar_id = course_id) AS self_references,
       count(similar_id) - count(DISTINCT similar_id) AS repeats,
       count(*) FILTER (listed.language <> owner.language) AS other_language,
       count(position) <> coalesce(len(scores), 0) AS length_mismatch,
       coalesce(list_bool_or(list_transform(
           scores, lambda score, n: n > 1 AND NOT isnan(score) AND score > scores[n - 1]
       )), false) AS unsorted
FROM stored_neighbours
LEFT JOIN {{list_entries}} USING (course_id)
LEFT JOIN languages AS owner ON owner.id = course_id
LEFT JOIN languages AS listed ON listed.id = similar_id
GROUP BY course_id, scores

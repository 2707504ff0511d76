WITH features AS {{tfidf_features}}
SELECT one.course_id AS src, other.course_id AS dst, language,
       round(sum(one.weight * other.weight), 6) AS score
FROM features AS one JOIN features AS other USING (language, term)
WHERE one.course_id <> other.course_id
GROUP BY ALL
HAVING score >= 0.25

SELECT DISTINCT course_id, language FROM {{tfidf_features}}

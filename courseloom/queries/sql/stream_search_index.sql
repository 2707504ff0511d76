SELECT term, count(*) AS df, sum(tf)::BIGINT AS occurrences, min(created_at) AS first_created
FROM {{index_entries courses}} JOIN courses USING (course_id)
GROUP BY term

SELECT course_id, term, language, tf,
       coalesce(tf * idf / nullif(sqrt(sum((tf * idf) ^ 2) OVER course), 0), 0) AS weight
FROM {{token_counts}} JOIN {{term_idf}} USING (term)
WINDOW course AS (PARTITION BY course_id)
QUALIFY sum(tf) OVER course >= 5

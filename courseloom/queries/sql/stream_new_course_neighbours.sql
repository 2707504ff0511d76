WITH counts AS (
    WITH courses AS (
        SELECT submission_id AS course_id, * FROM {{validated_submissions}} WHERE refusal IS NULL
    )
    FROM {{token_counts}}
), raw AS (
    SELECT course_id AS src, language, term, tf,
           tf * ln(((SELECT count(*) FROM {{similarity_corpus}}) + 1) / (coalesce(df, 0) + 1)) AS raw
    FROM counts LEFT JOIN {{term_idf}} USING (term)
), submitted AS (
    SELECT src, language, term, raw / nullif(sqrt(sum(raw ^ 2) OVER text), 0) AS own_weight
    FROM raw
    WINDOW text AS (PARTITION BY src)
    QUALIFY sum(tf) OVER text >= 5
), edges AS (
    SELECT src, course_id AS dst, round(sum(own_weight * weight), 6) AS score
    FROM submitted JOIN {{tfidf_features}} USING (language, term)
    GROUP BY ALL
    HAVING score >= 0.25
)
SELECT src AS submission_id, language, coalesce(ids, []) AS similar_ids,
       coalesce(cosines, []) AS scores
FROM (SELECT DISTINCT src, language FROM submitted) LEFT JOIN {{top_five edges}} ON course_id = src

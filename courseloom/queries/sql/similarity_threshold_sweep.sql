WITH degrees AS (
    SELECT course_id, tried.language, threshold_pct, count(dst) AS partners
    FROM (SELECT *, unnest([25, 30, 50, 70, 90])::BIGINT AS threshold_pct FROM {{featurised}}) AS tried
    LEFT JOIN {{similar_edges}} ON src = course_id AND score >= threshold_pct / 100
    GROUP BY ALL
)
SELECT language, threshold_pct, count(*) AS courses, (sum(partners) // 2)::BIGINT AS pairs,
       count(*) FILTER (partners >= 1) AS covered, count(*) FILTER (partners >= 5) AS full_lists
FROM degrees
GROUP BY ALL

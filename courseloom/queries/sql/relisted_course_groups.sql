WITH edges AS MATERIALIZED (FROM {{similar_edges}} WHERE score >= 0.9)
SELECT course_id, smallest AS group_id,
       count(*) OVER (PARTITION BY smallest) AS group_size,
       count(DISTINCT source.name) OVER (PARTITION BY smallest) AS sources
FROM {{smallest_reachable edges}} JOIN courses USING (course_id)

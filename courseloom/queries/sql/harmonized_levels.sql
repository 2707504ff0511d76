WITH classed AS (SELECT *, {{level_class level}} AS difficulty FROM courses)
SELECT source.name AS source_name, count(*) AS courses,
       count(*) FILTER (difficulty = 'beginner') AS n_beginner,
       count(*) FILTER (difficulty = 'intermediate') AS n_intermediate,
       count(*) FILTER (difficulty = 'advanced') AS n_advanced,
       count(*) FILTER (difficulty IS NULL) AS n_unknown,
       count(DISTINCT level) AS level_labels
FROM classed
GROUP BY ALL

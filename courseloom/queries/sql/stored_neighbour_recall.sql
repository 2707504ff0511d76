SELECT language, count(*) AS courses,
       sum(len(truth.similar_ids))::BIGINT AS true_entries,
       sum(len(list_intersect(truth.similar_ids, coalesce(served.similar_ids[:10], []))))::BIGINT
           AS found_entries,
       found_entries / nullif(true_entries, 0) AS recall
FROM {{featurised}}
JOIN {{similar_courses_exact}} AS truth USING (course_id)
LEFT JOIN stored_neighbours AS served USING (course_id)
GROUP BY language

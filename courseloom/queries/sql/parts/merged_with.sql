WITH stored AS {{flat_courses}}
SELECT course_id AS stored_id, 'kept' AS action, * EXCLUDE (course_id)
FROM stored ANTI JOIN $1 USING (source_name, access_link)
UNION ALL BY NAME
SELECT stored.course_id AS stored_id,
       CASE WHEN stored.course_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       $1.* REPLACE (if(stored.course_id IS NULL, $1.created_at, stored.created_at) AS created_at)
FROM $1 LEFT JOIN stored USING (source_name, access_link)

WITH shown AS {{public_course_view}},
recommended AS (
    SELECT entries.course_id, list(similar_id ORDER BY position) AS ids,
           list(title ORDER BY position) AS titles
    FROM {{list_entries}} AS entries JOIN shown ON shown.course_id = similar_id
    WHERE position <= 10
    GROUP BY ALL
)
SELECT course_id, title, short_description, keywords_text, language, level, source_name,
       last_updated, access_link, has_link,
       coalesce(ids, []) AS similar_ids, coalesce(titles, []) AS similar_titles
FROM shown LEFT JOIN recommended USING (course_id)

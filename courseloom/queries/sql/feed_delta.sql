WITH mapped AS {{feed_rows}},
stored AS (FROM {{flat_courses}} WHERE source_name IN ('Market CSV', 'Campus CSV')),
compared AS (
    SELECT course_id AS stored_id, source_name, access_link, sightings,
           list_filter([
               if(stored.title IS DISTINCT FROM fed.title, 'title', ''),
               if(stored.short_description IS DISTINCT FROM fed.short_description,
                  'short_description', ''),
               if(stored.keywords IS DISTINCT FROM fed.keywords, 'keywords', ''),
               if(stored.language IS DISTINCT FROM fed.language, 'language', ''),
               if(stored.level IS DISTINCT FROM fed.level, 'level', ''),
               if(stored.source_url IS DISTINCT FROM fed.source_url, 'source_url', ''),
               if(stored.external_id IS DISTINCT FROM fed.external_id, 'external_id', ''),
               if(stored.last_updated IS DISTINCT FROM fed.last_updated, 'last_updated', '')
           ], lambda name: name <> '' AND course_id IS NOT NULL AND sightings > 0) AS changed_fields
    FROM stored FULL JOIN {{latest_rows mapped}} AS fed USING (source_name, access_link)
)
SELECT stored_id, source_name, access_link,
       CASE
           WHEN stored_id IS NULL THEN 'new'
           WHEN sightings IS NULL THEN 'delisted'
           WHEN len(changed_fields) > 0 THEN 'changed'
           ELSE 'unchanged'
       END AS status,
       changed_fields
FROM compared

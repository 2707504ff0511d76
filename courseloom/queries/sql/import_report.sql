SELECT source_name, count(*) AS processed, count(reason) AS skipped,
       count(DISTINCT access_link) FILTER (is_stored IS NULL) AS upserted,
       processed - skipped - upserted AS modified
FROM {{feed_rows}}
LEFT JOIN (SELECT DISTINCT source_name, access_link, true AS is_stored FROM {{flat_courses}})
    USING (source_name, access_link)
GROUP BY source_name

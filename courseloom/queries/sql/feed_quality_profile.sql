SELECT feed, delivery_id,
       count(row_id) AS processed,
       count(reason) AS skipped,
       count(access_link) - count(DISTINCT access_link) AS repeated_links,
       count(access_link) FILTER (title = 'Untitled course') AS untitled,
       count(access_link) FILTER (short_description = 'No description') AS no_description,
       count(access_link) FILTER (language = 'unknown') AS unknown_language,
       count(access_link) FILTER (level = 'unknown') AS unknown_level,
       count(access_link) FILTER (last_updated IS NULL) AS no_date
FROM {{deliveries}} LEFT JOIN {{feed_rows}} USING (feed, delivery_id)
GROUP BY ALL

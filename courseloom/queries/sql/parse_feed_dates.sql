SELECT row_id AS record_id, last_updated,
       CASE
           WHEN update_date IS NOT NULL THEN 'last_update_date'
           WHEN last_updated IS NOT NULL THEN 'published_time'
       END AS taken_from
FROM {{market_rows header_feed}}

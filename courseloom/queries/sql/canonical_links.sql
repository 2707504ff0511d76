SELECT row_id AS record_id, access_link,
       nullif(count(access_link) OVER (PARTITION BY access_link), 0) AS link_records
FROM {{market_rows header_feed}}

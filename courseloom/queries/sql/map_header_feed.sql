SELECT row_id AS record_id, source_name, source_url, access_link, title, short_description,
       keywords, language, level, external_id, last_updated
FROM {{market_rows header_feed}}
WHERE reason IS NULL

SELECT row_id AS line_id, source_name, source_url, access_link, title, short_description,
       keywords, language, level, external_id, last_updated
FROM {{campus_rows}}
WHERE reason IS NULL

SELECT source.name AS source_name, count(*) AS courses,
       count(*) FILTER {{is_missing title}} AS no_title,
       count(*) FILTER {{is_missing short_description}} AS no_description,
       count(*) FILTER {{is_missing language}} AS no_language,
       count(*) FILTER {{is_missing level}} AS no_level,
       count(*) FILTER {{is_missing access_link}} AS no_link,
       count(*) FILTER (list_bool_and([{{is_missing word}} FOR word IN keywords]) IS NOT false)
           AS no_keywords,
       count(*) FILTER (last_updated IS NULL) AS no_date,
       min(last_updated) AS oldest_update,
       max(last_updated) AS newest_update
FROM courses
GROUP BY ALL

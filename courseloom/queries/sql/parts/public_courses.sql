SELECT course_id,
       {{shown title}} AS title,
       {{shown short_description}} AS short_description,
       coalesce(keywords, []) AS keywords,
       {{shown language}} AS language,
       {{shown level}} AS level,
       {{shown source.name}} AS source_name,
       {{shown source.url}} AS source_url,
       {{shown access_link}} AS access_link,
       coalesce(strftime(last_updated AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'), 'unknown')
           AS last_updated
FROM courses

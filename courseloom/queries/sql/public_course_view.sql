SELECT *,
       coalesce(array_to_string([coalesce(word, '') FOR word IN keywords], ', '), '')
           AS keywords_text,
       access_link <> 'unknown' AS has_link
FROM {{public_courses}}

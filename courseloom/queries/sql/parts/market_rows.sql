WITH cleaned AS (
    SELECT record_id AS row_id, delivery_id, received_at, course_url AS raw,
           {{cleaned COLUMNS(* EXCLUDE (record_id, delivery_id, received_at))}} AS "\0"
    FROM $1
), prepared AS (
    SELECT *,
           CASE
               WHEN course_url LIKE '/%' THEN 'https://www.market.example'
               WHEN course_url LIKE 'www.%' THEN 'https://'
               ELSE ''
           END || split_part(split_part(course_url, '#', 1), '?', 1) AS address,
           {{trimmed last_update_date}} AS update_text,
           {{trimmed published_time}} AS published_text
    FROM cleaned
)
SELECT 'market' AS feed, row_id, delivery_id, received_at, raw,
       'Market CSV' AS source_name,
       'https://www.market.example' AS source_url,
       nullif({{trimmed regexp_replace(address, '/$', '')}}, '') AS access_link,
       CASE WHEN access_link IS NULL THEN 'no_link' END AS reason,
       {{trimmed coalesce(nullif(title, ''), 'Untitled course')}} AS title,
       {{trimmed coalesce(nullif(description, ''), nullif(headline, ''), 'No description')}}
           AS short_description,
       [{{trimmed category}}, {{trimmed subcategory}}, {{trimmed topic}}] AS topics,
       list_filter(topics, lambda word, n: word NOT IN ('', '-') AND list_position(topics, word) = n)
           AS keywords,
       {{trimmed coalesce(nullif(language, ''), 'unknown')}} AS language,
       coalesce({{level_class level}}, 'unknown') AS level,
       id AS external_id,
       {{parsed_date update_text}} AS update_date,
       coalesce(update_date, {{parsed_date published_text}}) AS last_updated
FROM prepared

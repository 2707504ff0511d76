WITH files AS (
    SELECT file_id,
           regexp_extract_all(
               regexp_replace(content, '^\x{FEFF}', '') || chr(10), '((?:[^"\n]|"[^"]*")*?)\r?\n', 1
           ).list_filter(lambda record: record <> '') AS records
    FROM header_files
), records AS (
    SELECT file_id, records[1] AS first_record, unnest(records[2:]) AS record,
           generate_subscripts(records[2:], 1) AS record_no
    FROM files
), split AS (
    SELECT *, {{csv_fields first_record}} AS names, {{csv_fields record}} AS fields FROM records
)
SELECT file_id, record_no,
       nullif(fields[list_position(names, 'id')], '') AS id,
       nullif(fields[list_position(names, 'title')], '') AS title,
       nullif(fields[list_position(names, 'headline')], '') AS headline,
       nullif(fields[list_position(names, 'desc')], '') AS description,
       nullif(fields[list_position(names, 'course_url')], '') AS course_url,
       nullif(fields[list_position(names, 'category')], '') AS category,
       nullif(fields[list_position(names, 'subcategory')], '') AS subcategory,
       nullif(fields[list_position(names, 'topic')], '') AS topic,
       nullif(fields[list_position(names, 'language')], '') AS language,
       nullif(fields[list_position(names, 'level')], '') AS level,
       nullif(fields[list_position(names, 'last_update_date')], '') AS last_update_date,
       nullif(fields[list_position(names, 'published_time')], '') AS published_time
FROM split

WITH documents AS (
    SELECT DISTINCT submission_id, submitted_at, try_cast(body AS JSON) AS document
    FROM course_submissions
), fields AS (
    SELECT submission_id, submitted_at,
           {{required_text source.name}} AS source_name,
           {{required_text source.url}} AS source_url,
           {{required_text accessLink}} AS access_link,
           {{required_text title}} AS title,
           {{required_text shortDescription}} AS short_description,
           CASE json_type(document, '$.keywords')
               WHEN 'ARRAY' THEN json_extract_string(document, '$.keywords[*]')
               WHEN 'VARCHAR' THEN [json_extract_string(document, '$.keywords')]
               ELSE []
           END AS keywords,
           {{required_text language}} AS language,
           {{required_text level}} AS level,
           if(json_exists(document, '$.externalId'), document ->> '$.externalId', '') AS external_id,
           json_extract_string(document, '$.lastUpdated') AS date_text,
           {{parsed_date date_text}} AS last_updated,
           document
    FROM documents
)
SELECT * EXCLUDE (document, date_text),
       concat_ws(
           ', ',
           if(title IS NULL, 'title', NULL),
           if(short_description IS NULL, 'shortDescription', NULL),
           if(language IS NULL, 'language', NULL),
           if(level IS NULL, 'level', NULL),
           if(source_name IS NULL, 'source.name', NULL),
           if(source_url IS NULL, 'source.url', NULL),
           if(access_link IS NULL, 'accessLink', NULL),
           if(json_type(document, '$.source') <> 'OBJECT', 'source', NULL),
           if(date_text <> '' AND last_updated IS NULL, 'lastUpdated', NULL)
       ) AS faults,
       CASE
           WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
           WHEN faults <> '' THEN 'invalid'
       END AS refusal
FROM fields

WITH lines AS (
    SELECT line_id, delivery_id, received_at, line, fields,
           list_transform(fields, lambda field: nullif(nullif({{trimmed field}}, ''), '-')) AS given,
           {{trimmed replace(split_part(fields[-1], ';', 1), '"', '')}} AS date_text,
           (SELECT list(label) FROM allowed_labels WHERE facet = 'language') AS languages,
           (SELECT list(label) FROM allowed_labels WHERE facet = 'level') AS levels
    FROM positional_feed JOIN {{recover_positional_fields}} USING (line_id)
)
SELECT 'campus' AS feed, line_id AS row_id, delivery_id, received_at, line AS raw,
       CASE WHEN len(fields) < 12 THEN 'too_few_fields' WHEN given[1] IS NULL THEN 'no_link' END
           AS reason,
       'Campus CSV' AS source_name,
       'https://www.campus.example' AS source_url,
       CASE WHEN reason IS NULL THEN given[1] END AS access_link,
       coalesce(given[2], 'Untitled course') AS title,
       coalesce(given[8], 'No description') AS short_description,
       list_filter([given[3], given[6]], lambda word: word <> 'unknown') AS keywords,
       coalesce(list_filter([given[10]] || given[9:13], lambda v: v IN languages)[1], 'unknown')
           AS language,
       coalesce(list_filter([given[11]] || given[9:15], lambda v: v IN levels)[1], 'unknown')
           AS level,
       given[1] AS external_id,
       {{parsed_date date_text}} AS last_updated
FROM lines

WITH lines AS (SELECT line_id, {{trimmed line}} AS text FROM positional_feed)
SELECT line_id,
       text[1] = '"' AND strpos(text, ',') BETWEEN 1 AND strpos(text[2:], '"') AS repaired,
       {{csv_fields if(repaired, text[2:], text)}} AS fields,
       len(fields) AS field_count
FROM lines
WHERE text <> ''

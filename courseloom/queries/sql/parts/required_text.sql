CASE
    WHEN json_type(document, '$.$1') IS NULL THEN 'unknown'
    WHEN json_type(document, '$.$1') NOT IN ('OBJECT', 'ARRAY')
        THEN nullif({{trimmed json_extract_string(document, '$.$1')}}, '')
END

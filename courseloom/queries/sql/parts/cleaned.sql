trim({{trimmed replace(coalesce($1, ''), chr(65279), '')}}, '"')

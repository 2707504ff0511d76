CASE WHEN {{trimmed $1}} <> '' THEN $1 ELSE 'unknown' END

coalesce(lower({{trimmed $1}}) IN ('', '-', 'unknown', 'untitled course', 'no description'), true)

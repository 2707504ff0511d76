CASE
    WHEN lower($1) LIKE '%beginner%' THEN 'beginner'
    WHEN lower($1) LIKE '%intermediate%' THEN 'intermediate'
    WHEN lower($1) LIKE '%advanced%' THEN 'advanced'
END

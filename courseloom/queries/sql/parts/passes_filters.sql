(coalesce(request.language, '') = '' OR request.language = courses.language)
AND (coalesce(request.level, '') = '' OR request.level = courses.level)
AND (coalesce(request.source_name, '') = '' OR request.source_name = courses.source.name)
AND (coalesce(request.category, '') = '' OR list_contains(courses.keywords, request.category))

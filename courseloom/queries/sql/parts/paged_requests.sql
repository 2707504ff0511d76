SELECT DISTINCT request_id, coalesce(q, '') AS q, language, level, source_name, category,
       coalesce({{whole_number page}}, 1) AS page,
       coalesce({{whole_number page_limit}}, 20) AS page_size
FROM browse_requests

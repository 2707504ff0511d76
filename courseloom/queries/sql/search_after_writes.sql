WITH written AS MATERIALIZED (
    SELECT *, {name: source_name} AS source,
           row_number() OVER (ORDER BY stored_id NULLS LAST, source_name, access_link) AS course_id
    FROM {{catalog_after_writes}}
), ranked AS (
    WITH courses AS (FROM written)
    SELECT *, count(*) OVER (PARTITION BY request_id) AS total,
           row_number() OVER (PARTITION BY request_id ORDER BY relevance DESC, course_id) AS position
    FROM {{search_matches}}
)
SELECT request_id, position, total, stored_id, origin, written.source_name, access_link, title
FROM ranked JOIN {{paged_requests}} USING (request_id) JOIN written USING (course_id)
WHERE page > 0 AND page_size > 0 AND position BETWEEN (page - 1) * page_size + 1 AND page * page_size

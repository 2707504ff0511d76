WITH stored AS (FROM courses WHERE source.name = 'Market CSV'),
latest AS (
    SELECT external_id, access_link AS new_link, received_at AS seen_at
    FROM {{market_rows header_feed}}
    WHERE reason IS NULL AND external_id <> ''
    QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT course_id, external_id, access_link AS old_link, new_link, seen_at,
       EXISTS (FROM stored AS other WHERE other.access_link = new_link) AS new_link_stored
FROM stored JOIN latest USING (external_id)
WHERE access_link IS DISTINCT FROM new_link

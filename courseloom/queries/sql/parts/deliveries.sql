SELECT 'market' AS feed, delivery_id, min(received_at) AS received_at FROM header_feed GROUP BY ALL
UNION ALL
SELECT 'campus', delivery_id, min(received_at) FROM positional_feed GROUP BY ALL

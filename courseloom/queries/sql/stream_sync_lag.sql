SELECT feed, deliveries.delivery_id, received_at,
       count(DISTINCT sync_id) AS syncs, min(requested_at) AS first_sync_at
FROM {{deliveries}} AS deliveries
LEFT JOIN sync_requests
    ON lower(feed_name) = feed
    AND sync_requests.delivery_id = deliveries.delivery_id
    AND requested_at BETWEEN received_at AND received_at + INTERVAL 24 HOURS
GROUP BY ALL

WITH mapped AS {{feed_rows}},
calls AS (
    SELECT DISTINCT sync_id, requested_at, delivery_id,
           CASE WHEN lower(feed_name) IN ('market', 'campus') THEN lower(feed_name) END AS feed
    FROM sync_requests
), first_imports AS (
    SELECT sync_id
    FROM calls JOIN mapped USING (feed, delivery_id)
    ANTI JOIN {{flat_courses}} USING (source_name, access_link)
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY feed, access_link ORDER BY requested_at, sync_id) = 1
), carried_out AS (
    SELECT sync_id, count(row_id) AS processed, count(reason) AS skipped,
           (SELECT count(*) FROM first_imports WHERE sync_id = calls.sync_id) AS upserted
    FROM calls JOIN {{deliveries}} USING (feed, delivery_id)
    LEFT JOIN mapped USING (feed, delivery_id)
    GROUP BY sync_id
)
SELECT sync_id, feed,
       CASE
           WHEN feed IS NULL THEN 'unknown_source'
           WHEN processed IS NULL THEN 'missing_file'
           ELSE 'ok'
       END AS status,
       processed, skipped, upserted, processed - skipped - upserted AS modified
FROM calls LEFT JOIN carried_out USING (sync_id)

SELECT feed, date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS processed, count(reason) AS skipped, count(DISTINCT access_link) AS links
FROM {{feed_rows}}
GROUP BY ALL

WITH mapped AS {{market_rows header_feed}},
incoming AS (
    SELECT * EXCLUDE (sightings) RENAME (first_seen AS created_at, last_seen AS updated_at)
    FROM {{latest_rows mapped}}
)
FROM {{merged_with incoming}}

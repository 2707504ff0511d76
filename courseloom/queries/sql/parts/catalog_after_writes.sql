WITH mapped AS {{feed_rows}},
incoming AS (
    SELECT * EXCLUDE (sightings) RENAME (first_seen AS created_at, last_seen AS updated_at)
    FROM {{latest_rows mapped}}
)
SELECT * EXCLUDE (action, created_at, updated_at), if(action = 'kept', 'kept', 'imported') AS origin
FROM {{merged_with incoming}}
UNION ALL BY NAME
SELECT * EXCLUDE (submission_id, submitted_at, attempts), 'submitted' AS origin
FROM {{stream_submission_intake}} ANTI JOIN incoming USING (source_name, access_link)

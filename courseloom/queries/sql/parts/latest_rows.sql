SELECT source_name, source_url, access_link, title, short_description, keywords, language, level,
       external_id, last_updated,
       min(received_at) OVER link AS first_seen,
       max(received_at) OVER link AS last_seen,
       count(*) OVER link AS sightings
FROM $1
WHERE reason IS NULL
WINDOW link AS (PARTITION BY source_name, access_link)
QUALIFY row_number() OVER (link ORDER BY received_at DESC, row_id DESC) = 1

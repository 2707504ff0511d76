WITH sightings AS (
    SELECT *, (title, short_description, keywords, language, level, external_id, last_updated)
               AS content
    FROM {{market_rows header_feed}}
    WHERE reason IS NULL
), starts AS (
    SELECT *, row_number() OVER arrival AS n, count(*) OVER (PARTITION BY access_link) AS total
    FROM sightings
    WINDOW arrival AS (PARTITION BY access_link ORDER BY received_at, row_id)
    QUALIFY content IS DISTINCT FROM lag(content) OVER arrival
)
SELECT access_link, row_number() OVER link AS version_no, row_id AS record_id, title, level,
       last_updated, received_at AS valid_from, lead(received_at) OVER link AS valid_to,
       coalesce(lead(n) OVER link, total + 1) - n AS sightings
FROM starts
WINDOW link AS (PARTITION BY access_link ORDER BY n)

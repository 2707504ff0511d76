SELECT * EXCLUDE (faults, refusal), count(*) OVER link AS attempts
FROM {{validated_submissions}} ANTI JOIN {{flat_courses}} USING (source_name, access_link)
WHERE refusal IS NULL
WINDOW link AS (PARTITION BY source_name, access_link)
QUALIFY row_number() OVER (link ORDER BY submitted_at, submission_id) = 1

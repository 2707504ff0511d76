SELECT submission_id, coalesce(refusal, 'duplicate') AS status,
       CASE refusal
           WHEN 'malformed' THEN 'not a JSON object'
           WHEN 'invalid' THEN 'unusable value in ' || faults
           ELSE 'source and link are taken'
       END AS problem
FROM {{validated_submissions}} ANTI JOIN {{stream_submission_intake}} USING (submission_id)

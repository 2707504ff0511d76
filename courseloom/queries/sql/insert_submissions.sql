SELECT submission_id,
       coalesce(refusal, if(attempts IS NULL, 'duplicate', 'inserted')) AS status,
       inserted.* EXCLUDE (submission_id, submitted_at, attempts)
FROM {{validated_submissions}}
LEFT JOIN {{stream_submission_intake}} AS inserted USING (submission_id)

WITH tokens AS (
    SELECT course_id, language, unnest(regexp_extract_all(lower(text), '[a-z0-9_]{2,}')) AS word
    FROM {{similarity_corpus}}
)
SELECT course_id, word AS term, language, count(*) AS tf
FROM tokens ANTI JOIN stop_words USING (word)
GROUP BY ALL

WITH entries AS {{index_entries courses}},
requests AS (SELECT *, regexp_extract_all(q, '"([^"]*)"', 1) AS phrases FROM {{paged_requests}}),
terms AS {{requested_terms}},
weighted AS (
    SELECT term, course_id, tf,
           count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY course_id) AS length,
           (SELECT count(*) FROM courses) AS n,
           sum(tf) OVER () AS all_terms
    FROM entries
), scored AS (
    SELECT request_id, course_id,
           round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
                     / (tf + 1.2 * (0.25 + 0.75 * length / (all_terms / n)))), 6) AS relevance
    FROM terms JOIN weighted USING (term)
    GROUP BY ALL
    HAVING NOT bool_or(excluded)
)
SELECT request_id, course_id, relevance
FROM scored JOIN requests AS request USING (request_id) JOIN courses USING (course_id)
WHERE {{passes_filters}}
  AND phrases = list_filter(phrases, lambda phrase: list_bool_or(
      [contains(lower(text), lower(phrase)) FOR text IN list_concat([title, short_description], keywords)]
  ))

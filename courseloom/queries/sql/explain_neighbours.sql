SELECT course_id, similar_id,
       row_number() OVER (
           PARTITION BY course_id, similar_id ORDER BY round(contribution, 9) DESC, term
       ) AS position,
       term, contribution
FROM {{stored_pair_terms}}
WHERE course_id <> similar_id AND contribution > 0
QUALIFY position <= 3

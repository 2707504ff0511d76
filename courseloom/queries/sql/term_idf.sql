SELECT term, count(*) AS df, sum(tf)::BIGINT AS occurrences,
       ln(((SELECT count(*) FROM {{similarity_corpus}}) + 1) / (count(*) + 1)) AS idf
FROM {{token_counts}}
GROUP BY term

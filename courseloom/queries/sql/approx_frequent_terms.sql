SELECT term, sum(tf)::BIGINT AS occurrences, (sum(sum(tf)) OVER ())::BIGINT AS total
FROM {{index_entries courses}}
GROUP BY term
QUALIFY occurrences >= 0.001 * total

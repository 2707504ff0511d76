WITH counted AS (
    SELECT 'total' AS dimension, NULL AS value FROM $1
    UNION ALL SELECT 'source', source_name FROM $1
    UNION ALL SELECT 'language', language FROM $1
    UNION ALL SELECT 'level', level FROM $1
    UNION ALL SELECT 'keyword', unnest(keywords) FROM $1
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value NULLS LAST) AS position,
       value, count(*) AS n
FROM counted
WHERE dimension <> 'keyword' OR value NOT IN ('', 'unknown', 'Unknown')
GROUP BY dimension, value
QUALIFY dimension <> 'keyword' OR position <= 20

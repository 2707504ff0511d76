WITH listed AS (
    SELECT * RENAME (position AS stats_position)
    FROM {{catalog_stats}}
    WHERE dimension <> 'total' AND (dimension <> 'level' OR value NOT IN ('', 'unknown', 'Unknown'))
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY stats_position) AS position,
       coalesce(nullif(value, ''), 'unknown') AS label,
       n,
       count(*) OVER (PARTITION BY dimension) AS group_count,
       (SELECT count(*) FROM courses) AS total
FROM listed
QUALIFY position <= CASE dimension WHEN 'language' THEN 15 WHEN 'keyword' THEN 20 ELSE 10 END

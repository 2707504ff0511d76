WITH monthly AS (
    SELECT source.name AS source_name,
           date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month_start,
           count(*) AS added
    FROM courses
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(added) OVER (PARTITION BY source_name ORDER BY month_start))::BIGINT AS running_total,
       running_total / sum(added) OVER (ORDER BY month_start) AS catalog_share
FROM monthly

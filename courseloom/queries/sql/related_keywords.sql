WITH held AS (
    SELECT course_id, keyword, count(*) OVER (PARTITION BY keyword) AS holders
    FROM (SELECT DISTINCT course_id, keyword FROM {{course_keywords}})
), pairs AS (
    SELECT one.keyword, other.keyword AS related, count(*) AS shared,
           count(*) / (max(one.holders) + max(other.holders) - count(*)) AS overlap
    FROM held AS one JOIN held AS other USING (course_id)
    WHERE one.keyword <> other.keyword
    GROUP BY ALL
)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY overlap DESC, related) AS position,
       related, shared, overlap
FROM pairs
QUALIFY position <= 5

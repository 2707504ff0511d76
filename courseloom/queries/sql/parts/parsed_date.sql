CASE
    WHEN $1 SIMILAR TO '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,3})?)?'
        THEN try_cast($1 AS TIMESTAMP) AT TIME ZONE 'UTC'
    WHEN $1 SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)'
        THEN try_cast($1 AS TIMESTAMPTZ)
    WHEN $1 SIMILAR TO '\d\d?/\d\d?/\d{4}|[A-Z][a-z]+ \d\d?, \d{4}'
        THEN try_strptime($1, ['%m/%d/%Y', '%B %d, %Y']) AT TIME ZONE 'UTC'
END

WITH known AS (
    SELECT term AS suggestion, count(*) AS df FROM {{index_entries courses}} GROUP BY term
), unknown AS (
    SELECT term, count(*) AS requests
    FROM {{requested_terms}} ANTI JOIN known ON term = suggestion
    WHERE NOT excluded
    GROUP BY term
), pairs AS (
    -- levenshtein counts bytes, so each pair's characters are first given one byte each.
    SELECT *, starts_with(suggestion, term) AS completes,
           levenshtein(
               array_to_string([chr(instr(term, letter)::INT + 1) FOR letter IN split(term, '')], ''),
               array_to_string([chr(instr(term, letter)::INT + 1) FOR letter IN split(suggestion, '')], '')
           ) AS distance
    FROM unknown, known
)
SELECT term,
       row_number() OVER (PARTITION BY term ORDER BY completes DESC, distance, df DESC, suggestion)
           AS position,
       suggestion, completes, distance, df, requests
FROM pairs
WHERE completes OR distance <= 2
QUALIFY position <= 5
